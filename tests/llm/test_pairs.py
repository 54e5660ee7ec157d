"""Hard negatives and spelling variants against comparing all pairs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from armslot.llm import hard_negatives, passages, spelling


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "LOT_ANCHORS", 10)
    draw = np.random.default_rng(4)
    vectors = np.round(draw.normal(size=(300, 4)) * draw.choice([0.1, 1, 5], size=(300, 1)), 1)
    vectors[100:160] = vectors[100]  # a hot group of copies
    vectors[7] = 0
    rows = [(i, v.tolist(), int(i % 3), "x") for i, v in enumerate(vectors)]
    odd = [(300, None, 1, "x"), (301, [1.0] * 4, None, "x"), (302, [1.0, float("nan"), 1.0, 1.0], 1, "x"), (303, [1.0, None, 1.0, 1.0], 1, "x"),
           (304, [float("inf")] * 4, 0, "x"), (None, [1.0] * 4, 1, "x"), rows[20], rows[20]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, block string")
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for a in range(0, 300, 10):
        score = whole @ whole[a]
        order = sorted(range(300), key=lambda i: (-score[i], i))
        for p in [i for i in order if i % 3 == a % 3 and i != a][:5]:
            fit = [i for i in order if i % 3 != a % 3 and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            want += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:10], 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("letters", ["ab", "aé"])
def test_spelling_variants(spark, letters):
    draw = np.random.default_rng(6)
    counts = {"".join(draw.choice(list(letters), size=n)): int(10 ** draw.uniform(0.4, 3)) for n in draw.integers(1, 12, size=150)}
    # Runs of thousands of letters, as junk texts hold them.
    counts |= {"x" * 3000: 50, "x" * 3001: 3, "x" * 1500 + "y" + "x" * 1499: 4}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(words).collect()}
    assert found == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_words_of_texts(spark):
    texts = ["Receive RECEIVE receive, recieve1recieve", None, "", "receive receive receive short ÀÉÎÕÜßñ÷", *["receive"] * 20]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, doc_id long, word string")
    found = {r["word"]: (r["form"], r["n"]) for r in spelling.spelling_variants(docs).collect()}
    assert found == {"receive": (None, 26), "recieve": (None, 2)}
    runs = Counter(r["word"] for r in spelling.letter_runs(docs).collect())
    assert runs["ÀÉÎÕÜßñ÷"] == 1 and len(runs) == 3
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_a_text_is_prepared_once_for_all_comparisons():
    # Made up for the test: a passage of 60 words inside two other texts.
    passage = " ".join(f"w{i}" for i in range(60))
    others = passages.shingle_hashes(f"before it {passage} after it")
    prepared = passages.Compared.of(others)
    for ahead in (0, 3):
        hashes = passages.shingle_hashes("x " * ahead + passage)
        spans = [{"number": passages.HASHES, "first": 0, "last": len(hashes) - passages.RUN}]
        found = passages.shared_passages(hashes, prepared, spans)
        assert found == passages.shared_passages(hashes, others, spans)
        assert [(end, alike) for _, end, _, alike in found] == [(ahead + 60, 1.0)]
