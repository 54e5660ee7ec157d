"""Groups of spelling variants: words one edit apart, led by the most frequent.

Near words are found in a trie that is a Spark table of edges, walked level by
level for all words at once.  A state of the walk is a word, how much of it has
been read, and the node reached.  On its own path a word needs no search: its
prefixes are its nodes.  Where another edge leaves that path, the word takes it
with one edit (a replaced or an inserted character), and from there on the rest
must fit exactly.  States that end together with a stored word are its near words.

Two words that differ by one edit share the first or the last half of the shorter
one.  So words enter a trie of words and one of reversed words, each below the
first half only, where few edges leave a node.  No state starts at the root, which
all words share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armslot.plans.grains import materialized

# Latin letters with and without marks.
LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_OCCURRENCES = 2
# A form is at least so many times as frequent as the variant.
FORM_RATIO = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_LENGTH) -> DataFrame:
    """``key`` and ``word``: every maximal run of at least ``least`` letters of the
    texts, A-Z in lower case.  A null text has none."""
    # Runs are taken greedily from the left, so one of enough letters is found whole.
    found = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select(F.col(key).alias("key"), F.explode(found).alias("word"))


def frequent_words(runs: DataFrame, least: int = LEAST_LENGTH, occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """``word`` and ``n``, its number of rows, of words that are long and frequent
    enough.  Counts are combined before the shuffle."""
    counted = runs.where(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= occurrences)


def trie_depths(longest: int) -> list[int]:
    """Depths of the trie's nodes: each character up to 16, then steps of an eighth
    of the depth, so that a run of thousands of letters takes a few levels."""
    depths = [0]
    while depths[-1] < longest:
        depths.append(depths[-1] + max(1, depths[-1] // 8))
    return depths


def _prefix(length: Column | int) -> Column:
    return F.substring("spelling", F.lit(1), F.lit(length) if isinstance(length, int) else length)


def _node(length: Column | int) -> Column:
    """Number of the node that the first characters of a spelling lead to."""
    return F.xxhash64("reversed", _prefix(length))


def trie_edges(spellings: DataFrame, depths: list[int]) -> DataFrame:
    """Edges ``depth, node, label, child`` below the first half of each spelling,
    with ``ends``, whether a word ends at the child, and ``leads``, the characters
    that follow there."""
    steps = F.array(*[F.struct(F.lit(a).alias("depth"), F.lit(b).alias("below")) for a, b in zip(depths, depths[1:])])
    # A word is also looked for from one that is a character shorter.
    taken = F.filter(steps, lambda s: (s["below"] > F.floor((F.col("size") - 1) / 2)) & (s["depth"] < F.col("size")))
    cut = spellings.select("reversed", "spelling", "size", F.inline(taken))
    stop = F.least("below", "size")
    edges = cut.select(
        "depth",
        _node(F.col("depth")).alias("node"),
        F.substring("spelling", F.col("depth") + 1, stop - F.col("depth")).alias("label"),
        _node(stop).alias("child"),
        (stop == F.col("size")).alias("ends"),
        F.substring("spelling", stop + 1, F.lit(1)).alias("lead"),
    )
    grouped = edges.groupBy("depth", "node", "label", "child")
    return grouped.agg(F.max("ends").alias("ends"), F.array_join(F.collect_set("lead"), "").alias("leads"))


def _fits(read: Column) -> Column:
    """Whether a spelling can go on or end at an edge's child after ``read``
    characters."""
    following = F.substring("spelling", read + 1, F.lit(1))
    return F.when(read == F.col("size"), F.col("ends")).otherwise((following != "") & F.contains("leads", following))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for all pairs of ``words`` (word, n) that differ by
    one inserted, deleted or replaced character, in both directions.

    Words are distinct and not null."""
    both = F.explode(F.array(F.lit(False), F.lit(True))).alias("reversed")
    spelling = F.when(F.col("reversed"), F.reverse("word")).otherwise(F.col("word"))
    spellings = words.select("word", "n", both).select("reversed", spelling.alias("spelling"), F.length("word").alias("size"), "n")
    spellings = materialized(spellings)
    shortest, longest = spellings.agg(F.min("size"), F.max("size")).first()
    depths = trie_depths(longest or 1)
    # Sorted by depth, so that each level reads its own pages of the table.
    edges = materialized(trie_edges(spellings, depths).sortWithinPartitions("depth"))

    state = ["reversed", "spelling", "size", "n"]
    label, size = F.col("label"), F.length("label")
    frontier, ended = None, []
    for depth, below in zip(depths, depths[1:]):
        if below <= (shortest or 0) // 2:
            continue
        here = edges.where(F.col("depth") == depth).drop("depth")
        # Words on their own path whose first half ends at or above this depth.
        inside = (F.floor(F.col("size") / 2) < below) & (F.col("size") >= depth)
        own = spellings.where(inside).withColumn("node", _node(depth)).join(here, "node")
        ahead = F.substring("spelling", F.lit(depth + 1), size)
        shorter = F.substring("spelling", F.lit(depth + 1), size - 1)
        # A single character that differs is one edit; longer labels are compared.
        replaced = (F.length(ahead) == size) & ((size == 1) | (F.levenshtein(label, ahead, 1) == 1))
        inserted = (F.length(shorter) == size - 1) & ((size == 1) | (F.levenshtein(label, shorter, 1) == 1))
        ways = [F.when(way & _fits(read), read) for way, read in ((replaced, depth + size), (inserted, depth + size - 1))]
        # The edit is made where the two words first differ.
        edited = own.where(label != ahead).select(*state, "child", "ends", F.explode(F.array_compact(F.array(*ways))).alias("read"))
        if frontier is not None:
            rest = frontier.join(here, "node").where(label == F.substring("spelling", F.col("read") + 1, size))
            rest = rest.withColumn("read", F.col("read") + size).where(_fits(F.col("read")))
            edited = edited.unionByName(rest.select(*edited.columns))
        reached = materialized(edited.withColumnRenamed("child", "node"))
        complete = F.col("read") == F.col("size")
        ended.append(reached.where(complete).select(*state, "node"))
        frontier = reached.where(~complete).drop("ends")
    stored = spellings.select(F.xxhash64("reversed", "spelling").alias("node"), F.col("spelling").alias("other"), F.col("n").alias("other_n"))
    pairs = reduce(DataFrame.union, ended).join(stored, "node")
    # Nodes are numbered by a hash; the words themselves decide.
    pairs = pairs.where(F.levenshtein("spelling", "other", 1) == 1)
    word, other = (F.when(F.col("reversed"), F.reverse(c)).otherwise(F.col(c)) for c in ("spelling", "other"))
    ends = [F.struct(word.alias("word"), F.col("n").alias("n")), F.struct(other.alias("word"), F.col("other_n").alias("n"))]
    ways = F.array(*[F.struct(a["word"].alias("word"), a["n"].alias("n"), b["word"].alias("near"), b["n"].alias("near_n")) for a, b in (ends, ends[::-1])])
    return pairs.select(F.inline(ways)).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the word reached by following ``form`` to the last one.

    Each round doubles the steps taken.  A form is many times as frequent as its
    variant, so there are no circles and few rounds."""
    roots = materialized(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialized(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return roots
        roots = moved.drop("next")


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Spelling variants among ``words`` (word, n), one row per word.

    ``form`` is the most frequent near word (of equal ones the first by code point)
    if it occurs at least ``ratio`` times as often, else null; ``root`` the last word
    reached by following forms, the word itself without one; ``n_near`` the number
    of near words; ``form_n`` the form's occurrences.  No words give no rows.
    """
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")
    )
    joined = words.select("word", "n").join(near, "word", "left")
    best_n = -F.col("best.less")
    is_form = best_n >= ratio * F.col("n")
    found = materialized(
        joined.select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            F.col("n").cast("long").alias("n"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, best_n).cast("long").alias("form_n"),
        )
    )
    roots = last_forms(found.where(F.col("form").isNotNull()))
    out = found.join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spelling variants among the words of all texts; see :func:`group_variants`.

    Null and empty texts have no words; repeated rows count as often as they occur;
    other columns are ignored."""
    return group_variants(materialized(frequent_words(letter_runs(docs, key, text))))
