"""Text operators against plain Python versions on small rows.

All texts, chat turns, credentials and numbers here are made up for the tests.
"""

import hashlib
import random
import re
import struct
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from armslot.llm import (
    byte_digest,
    chat,
    merge_automaton,
    mixing,
    packed_ids,
    passages,
    personal_data,
    quality_rules,
    simhash,
    token_counts,
)
from armslot.llm.pieces import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "a  b \n c\t\td\n\n e",
    "it's I'll DON'T 12345 6",
    "<|endoftext|> x <|endoftext|>y",
    "İstanbul ΣΣ é é \U0001f600\U0001f600 한국어 \x00 \x85",
    "aaaaaaaaaaaaaaaa" * 40,
    "same line here\nsame line here\n" * 9,
    "long text " * 30_000,
]


def texts():
    chosen = random.Random(5)
    return ODD + ["".join(chosen.choices("ab c\n\t'st é1<|>.-@", k=chosen.randint(1, 60))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with an extra column whose name an operator might want itself."""
    rows = [(i, x, f"s{i % 3}", i) for i, x in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_measures(docs, empty):
    found = by_id(docs.select("doc_id", quality_rules.assess(F.col("text")).alias("q")))
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if times[x] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        q = found[i].q
        assert (q.n_words, q.word_chars) == (len(words), sum(map(len, words)))
        assert (q.n_dup_lines, q.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert ("few_words" in q.failed) == (len(words) < 10)
        assert ("repeats_itself" in q.failed) == (100 * len(repeated) > 20 * len(words))
    assert quality_rules.keep_good(empty).columns == empty.columns
    assert quality_rules.keep_good(empty).count() == 0


def test_stop_words_are_expected_in_listed_languages_only(spark):
    russian = "Сегодня утром мы долго шли вдоль реки и говорили о книгах которые прочитали этим летом " * 2
    rows = [
        (0, "ru", russian + "а потом вернулись домой"),
        (1, "en", "WE WALKED ALONG THE RIVER AND TALKED OF BOOKS THAT EVERYONE SHOULD READ IN A QUIET SUMMER "
                  "BEFORE ANYBODY ELSE COULD TELL HOW THEIR STORIES END FOR GOOD"),
        (2, "en", " ".join(f"menu{i} login{i}" for i in range(20))),
        (3, None, " ".join(f"слово{i}" for i in range(40))),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    lenient = tuple(rule for rule in quality_rules.RULES if rule.name != "repeats_itself")
    assert {r.doc_id for r in quality_rules.keep_good(docs, rules=lenient, lang="lang").collect()} == {0, 1, 3}


def test_tokens_equal_the_library(docs, tmp_path):
    counter = Tokenizer.from_file(tokenizer_path(token_counts.VOCABULARY))
    codec = Tokenizer.from_file(tokenizer_path(merge_automaton.VOCABULARY))
    counted = by_id(docs.select("doc_id", token_counts.count_tokens(F.col("text"), tokenizer_path(token_counts.VOCABULARY)).alias("n")))
    encoded = by_id(merge_automaton.encode_documents(docs, tokenizer_path(merge_automaton.VOCABULARY)))
    folder = str(tmp_path / "ids")
    index = packed_ids.write_packed(docs, tokenizer_path(packed_ids.VOCABULARY), folder)
    packed = by_id(packed_ids.read_packed(index, folder))
    checked = by_id(packed_ids.stored_checksums(index, folder))
    start = 0
    for i, text in enumerate(texts()):
        assert counted[i].n == len(counter.encode(text or "", add_special_tokens=False).ids)
        ids = codec.encode(text or "", add_special_tokens=False).ids
        assert encoded[i].ids_sha256 == sha(",".join(map(str, ids)))
        assert encoded[i].decoded_sha256 == sha(codec.decode(ids, skip_special_tokens=False))
        assert packed[i].ids == [*ids, 0] and packed[i].start == start
        assert checked[i].ids_crc32 == crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 0))
        start += len(ids) + 1


def test_cuts_equal_the_library_for_any_character():
    # Made-up texts: white space that libraries class differently, joined
    # signs, special strings, and characters from all over Unicode.
    seeds = ["<|endoftext|>", "'s", "\x1c", "\x85", "\u180e", "\u3000", "  ", "\n", "\u0130", "\u00bd", "ab", "9", "\x00"]
    rng = random.Random(5)
    words, letters = (Tokenizer.from_file(tokenizer_path(x)) for x in (token_counts.VOCABULARY, merge_automaton.VOCABULARY))
    counter = token_counts.TokenCounter(tokenizer_path(token_counts.VOCABULARY))
    codec = merge_automaton.ByteBpe(tokenizer_path(merge_automaton.VOCABULARY))
    for _ in range(3000):
        text = "".join(rng.choice([rng.choice(seeds), chr(rng.randrange(0xD800)), chr(rng.randrange(0xE000, 0x110000))]) for _ in range(9))
        assert counter.count(text) == len(words.encode(text, add_special_tokens=False).ids)
        assert codec.encode(text).tolist() == letters.encode(text, add_special_tokens=False).ids


def test_packing_any_width():
    import numpy as np

    for bits in (1, 13, 16, 17, 31):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
        assert (packed_ids.unpack(packed_ids.pack(ids, bits), bits, len(ids)) == ids).all()


def test_packed_files_of_odd_rows(spark, empty, tmp_path):
    path = tokenizer_path(packed_ids.VOCABULARY)
    rows = [(7, "twice"), (7, "twice"), (7, "other words"), (None, "no id"), (None, None), (-3, ""), (2**40, "far")]
    folder = str(tmp_path / "odd")
    docs = spark.createDataFrame(rows * 30, "doc_id long, text string").repartition(4)
    index = packed_ids.write_packed(docs, path, folder)
    found = packed_ids.read_packed(index, folder).orderBy("start").collect()
    library = Tokenizer.from_file(path)
    expected = sorted((i is not None, i or 0, [*library.encode(x or "").ids, 0]) for i, x in rows * 30)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.ids) for r in found) == expected
    assert [(r.doc_id is not None, r.doc_id or 0) for r in found] == [x[:2] for x in expected]
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) for r in found)])[:-1].tolist()
    assert packed_ids.stored_checksums(packed_ids.write_packed(empty, path, f"{folder}-empty"), f"{folder}-empty").count() == 0


def test_mix_meets_targets(spark, docs, empty):
    sizes = [(i, " ".join(["w"] * (1 + i * 7 % 50)), ["a", "b", None][i % 7 % 3]) for i in range(900)]
    df = spark.createDataFrame(sizes, "doc_id long, text string, source string")
    rows = mixing.mix(df).collect()
    assert len(rows) == 900 and all(r.copies <= 2 for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r.row.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 50
    assert sum({r.row.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    again = {r.row.doc_id: r.copies for r in mixing.mix(df.repartition(5)).collect()}
    assert again == {r.row.doc_id: r.copies for r in rows}
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(empty).count() == 0


def test_chat_round_trip(spark):
    said = ["<|end|>", "<\\|", "<\\\\|x", "<<|", "a<", "\\", "<|turn|>assistant<|text|>x", "", None, "$1 \\1"]
    rows = [(1, i, "assistant" if i % 2 else "us<|text|>er", x) for i, x in enumerate(said)]
    rows += [(2, 0, None, None)]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    read = {r.conv_id: r for r in chat.transcript_digests(formatted).collect()}
    assert read[1].turns_sha256 == sha("".join(f"{role}\n{x or ''}\n" for _, _, role, x in rows[:-1]))
    assert read[1].loss_sha256 == sha("".join(x or "" for x in said[1::2]))
    assert (read[2].n_turns, read[2].loss_chars, read[2].turns_sha256) == (1, 0, sha("\n\n"))
    examples = chat.prefix_examples(formatted).orderBy("position").collect()
    assert [x.position for x in examples] == [2, 4, 6, 8, 10]
    assert all(a.text == b.text[: len(a.text)] for a, b in zip(examples, examples[1:]))
    assert examples[2].text[examples[2].loss_start : examples[2].loss_end] == "\\"


def test_chat_digests_come_from_written_examples(spark, monkeypatch):
    # Made up for the test: one conversation ends with a question, one has no reply.
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (2, 0, "user", "d")]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    written = chat.prefix_examples(formatted, with_rest=True)
    found = {(r.conv_id, r.position): (r.text.count(chat.TURN), r.loss_start is None) for r in written.collect()}
    assert found == {(1, 2): (2, False), (1, 3): (3, True), (2, 1): (1, True)}
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.transcript_digests(formatted).collect()} == {1: (3, 1), 2: (1, 0)}
    replaced = written.withColumn("text", F.regexp_replace("text", "b", "x"))
    before = chat.transcript_digests(formatted).where("conv_id = 1").first()
    monkeypatch.setattr(chat, "prefix_examples", lambda *_, **__: replaced)
    assert chat.transcript_digests(formatted).where("conv_id = 1").first().loss_sha256 != before.loss_sha256


def test_exact_personal_data(spark, docs, empty):
    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0

    digits = lambda x: re.sub("[^0-9]", "", x)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda x: all(int(y) <= 255 for y in x.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    }
    chosen = random.Random(2)
    rows = ["a@b.c_x@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "4111-1111-1111-1111-", "1 " * 20_000, None]
    rows += ["".join(chosen.choices("ab1234567890. -+@()", k=60)) for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = by_id(df.select("doc_id", personal_data.exact_spans(F.coalesce("text", F.lit(""))).alias("found")))
    for i, text in enumerate(rows):
        for kind, (pattern, valid) in rules.items():
            expected = [m.span() for m in re.finditer(pattern, text or "") if valid(m.group())]
            assert [(x.start, x.end) for x in found[i].found[kind]] == expected
    assert personal_data.mask_documents(docs).count() == docs.count()
    assert personal_data.mask_documents(empty).count() == 0


def test_credentials_are_masked(spark):
    secret = "0cf1bbc67ab39b2ddebadc809bed189ed8c6ac4d"
    rows = [(i, f'a token = "{secret[i:] + secret[:i]}" or mail me.{i}@mail.example') for i in range(20)]
    masked = personal_data.mask_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.text for r in masked} == {'a token = "[SECRET]" or mail [EMAIL]'}


def test_simhash_groups(spark, docs, empty):
    found = by_id(simhash.near_duplicate_groups(docs))
    prints = {i: r.fingerprint % (1 << 64) for i, r in found.items()}
    groups = {i: {i} for i in prints}
    for i in prints:
        for j in range(i):
            if groups[i] is not groups[j] and (prints[i] ^ prints[j]).bit_count() <= 3:
                groups[i] |= groups[j]
                for k in groups[i]:
                    groups[k] = groups[i]
    assert {i: r.component_id for i, r in found.items()} == {i: min(x) for i, x in groups.items()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(x) for x in groups.values()}
    assert simhash.drop_near_duplicates(empty).count() == 0
    # Rows without ids are kept apart by their text, repeated ones are one.
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(None, words), (None, words), (None, words[::-1]), (7, words)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(7, words), (0, words[::-1])])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_task_holds_the_vocabulary_once(docs):
    encoded = merge_automaton.encode_documents(docs, tokenizer_path(merge_automaton.VOCABULARY))
    assert _plan(encoded).count("ArrowEvalPython") == 1


def test_near_duplicates_move_texts_once(spark, docs):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(simhash.drop_near_duplicates(docs.localCheckpoint()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One exchange for the texts, one for the chosen rows.
    assert plan.count("Exchange hashpartitioning") == 2


def test_close_fingerprints_form_chains(spark):
    chosen = random.Random(8)
    values = {chosen.getrandbits(63)}
    for _ in range(400):
        x = chosen.choice(sorted(values))
        for _ in range(chosen.choice((1, 3, 3, 9))):
            x ^= 1 << chosen.randrange(63)
        values.add(x)
    linked = simhash.close_links(spark.createDataFrame([(x,) for x in values], "fingerprint long"))
    roots = {r.node: r.root for r in simhash.connected_components(linked).collect()}
    left, expected = set(values), {}
    while left:
        group, edge = set(), [min(left)]
        while edge:
            x = edge.pop()
            near = {y for y in left if (x ^ y).bit_count() <= 3}
            left -= near
            group |= near
            edge += near
        expected |= {x: min(group) for x in group}
    assert {x: roots.get(x, x) for x in values} == expected


def test_compact_windows_are_nodes_of_the_cartesian_tree():
    def nodes(hashes, run, low, high):
        if high - low < run:
            return []
        least = low + int(hashes[low:high].argmin())
        own = (int(hashes[least]), max(low, least - run + 1), min(least, high - run))
        return [own, *nodes(hashes, run, low, least), *nodes(hashes, run, least + 1, high)]

    for n in (7, 8, 300):
        rng = np.random.default_rng(n)
        hashes = np.stack([rng.permutation(n), rng.permutation(n)]).astype("<u8")
        for run in (1, 2, 7):
            found = zip(*(x.tolist() for x in passages.compact_windows(hashes, run)))
            assert sorted(found) == sorted((i, *x) for i in (0, 1) for x in nodes(hashes[i], run, 0, n))
    assert [x.tolist() for x in passages.compact_windows(np.zeros((1, 9), "<u8"), 4)] == [[0], [0], [0], [5]]


def test_repeated_passages(spark, empty):
    chosen = random.Random(4)
    prose = lambda n: [f"w{chosen.randrange(5000)}" for _ in range(n)]
    passage = prose(70)
    rows = [(i, " ".join([*prose(80 + i), *passage, *prose(90)])) for i in range(12)]
    rows += [(i, " ".join(prose(200))) for i in range(12, 24)]
    edited = passage[:35] + ["changed"] + passage[36:]
    rows += [(24, " ".join([*prose(300), *edited])), (25, None), (26, ""), (None, " ".join(passage))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} | {r.other_id for r in found} == {*range(12), 24}
    exact = {r.doc_id: (r.start_word, r.end_word) for r in found if r.doc_id < 12 and r.similarity == 1}
    assert all(start <= 80 + i and end >= 150 + i for i, (start, end) in exact.items()) and exact
    assert len(found) < 40
    assert passages.repeated_passages(empty).count() == 0


def test_copies_share_their_whole_text(spark):
    rows = [(i, " ".join(f"w{k}" for k in range(n))) for i, n in ((1, 50), (2, 50), (3, 49), (4, 49))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(2, 0, 50, 1, 0, 1.0)]


def test_other_version_does_not_hide_a_passage(spark):
    chosen = random.Random(8)
    prose = lambda n: [f"w{chosen.randrange(5000)}" for _ in range(n)]
    rows = []
    for i in range(0, 90, 3):
        passage = prose(50)
        version = [*passage[:16], "changed", *passage[17:33], "changed", *passage[34:]]
        rows += [(i, " ".join(version)), *((i + k, " ".join([*prose(40), *passage, *prose(40 + k)])) for k in (1, 2))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = {(r.doc_id, r.other_id) for r in found if r.start_word <= 40 and r.end_word >= 90}
    assert linked == {(i + 2, i + 1) for i in range(0, 90, 3)}


def test_no_version_of_a_passage_is_left_out(spark):
    # Made-up texts: one passage with up to two words changed, put in or left out.
    chosen = random.Random(12)
    prose = lambda n: [f"w{chosen.randrange(5000)}" for _ in range(n)]
    passage, texts = prose(56), {}
    for i in range(60):
        version = list(passage)
        for _ in range(chosen.randrange(3)):
            at, new = chosen.randrange(56), chosen.choice(([], prose(1), prose(2)))
            version[at : at + chosen.randrange(2)] = new
        texts[i] = [*prose(chosen.randrange(30)), *version, *prose(chosen.randrange(30))]

    def runs(words):
        shingles = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        return [set(shingles[k : k + 46]) for k in range(len(shingles) - 45)]

    held = {i: runs(words) for i, words in texts.items()}
    alike = {(i, k) for i in held for k in held if i < k and any(len(a & b) >= 0.8 * len(a | b) for a in held[i] for b in held[k])}
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    linked = {i: {i} for i in texts}
    for r in found:
        assert (min(r.doc_id, r.other_id), max(r.doc_id, r.other_id)) in alike
        linked[r.doc_id].add(r.other_id)
    assert 500 < len(alike) < 1770
    assert [x for x in sorted(alike) if not linked[x[0]] & linked[x[1]]] == []


def test_quotation_does_not_hide_the_whole_passage():
    chosen = random.Random(7)
    prose = lambda n: [f"w{chosen.randrange(5000)}" for _ in range(n)]
    passage = prose(70)
    text = passages.shingle_hashes(" ".join([*prose(60), *passage, *prose(60)]))
    other = passages.shingle_hashes(" ".join([*passage[:30], *prose(100), *passage, *prose(40)]))
    spans = [{"number": k, "first": 0, "last": len(text) - passages.RUN} for k in range(passages.HASHES)]
    [(start, end, other_start, alike)] = passages.shared_passages(text, other, spans)
    assert start <= 60 and end >= 130 and alike == 1
    assert other_start - start == 130 - 60


def test_byte_fingerprints(docs, empty):
    chosen = random.Random(6)
    prose = [" ".join("".join(chosen.choices("etaoinshr", k=chosen.randint(2, 9))) for _ in range(500)) for _ in range(2)]
    a, b = map(byte_digest.digest, prose)
    edited = byte_digest.digest(prose[0][:2000] + prose[1][: len(prose[0]) - 2000])
    assert byte_digest.similarity(a, a) == 1
    assert byte_digest.similarity(a, edited) == byte_digest.similarity(edited, a) > 0.4
    assert byte_digest.similarity(a, b) < 0.1
    assert byte_digest.similarity("", a) == 0
    found = by_id(docs.select("doc_id", byte_digest.fingerprint(F.col("text")).alias("f")))
    assert all(found[i].f == byte_digest.digest(x) for i, x in enumerate(texts()))
    assert found[0].f == found[1].f == ""


def test_short_texts_with_common_windows_are_alike():
    chosen = random.Random(9)
    prose = lambda n: "".join(chosen.choices("etaoinshr ", k=n))
    for n in range(48, 400):
        text = prose(n)
        edited = text[: n - n // 3] + prose(n // 3)
        assert byte_digest.similarity(byte_digest.digest(text), byte_digest.digest(edited)) > 0


def test_every_run_of_windows_selects_its_rarest():
    ranks = np.random.default_rng(3).integers(0, 9, 400)
    chosen = set()
    for i in range(400):
        run = range(max(0, i - byte_digest.BEFORE), i + 1)
        chosen.add(max(run, key=lambda k: (ranks[k], k)))
    assert byte_digest._selected(ranks).tolist() == sorted(chosen)


def test_rarity_follows_from_byte_counts():
    data = np.frombuffer(random.Random(10).randbytes(300).hex().encode() + b"a" * 50, np.uint8)
    ranks = byte_digest._rarity(data)
    for i, rank in enumerate(ranks):
        share = np.unique(data[i : i + 32], return_counts=True)[1] / 32
        entropy = -(share * np.log2(share)).sum()
        assert abs(rank / 32 / 1024 - abs(entropy - byte_digest.TYPICAL_ENTROPY)) < 0.001
