"""Passages that recur across documents, found by compact windows.

For one hash function, the least hash of a run of five-word shingles names the
run.  The Cartesian tree over a text's hashes shows which runs share their least
hash: all that lie in one node's range and contain the node.  A text with n
shingles thus has about 2 n / t such compact windows for runs of at least t,
instead of n squared runs.

Windows of several hash functions are matched between documents.  Where enough
functions agree on the same run, the two texts are compared shingle by shingle.

Hash functions agree by chance, so pieces of text are matched as well.  Runs that
are similar enough differ by a word that was changed, put in or left out, or at
their ends, so a long piece of them is the same in both.  Where several texts hold
such a piece, they are put in classes: those of one class have the same words
around it but for one.  All texts of a class are similar to each other, so one of
them can stand for the others and no shared passage is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armslot.llm.columns import documents
from armslot.plans.grains import materialized

SHINGLE = 5
LENGTH = 50  # words
RUN = LENGTH - SHINGLE + 1  # shingles in a passage of that length
SIMILARITY = 0.8
HASHES = 6
AGREEING = 3
SHARED = math.ceil(2 * SIMILARITY / (1 + SIMILARITY) * RUN)  # shingles that similar runs have in common
PIECE = 11  # shingles
UNBROKEN = (SHARED + 1) // 2  # shingles in a row that similar runs share at least, with one word edited
AROUND = RUN - PIECE  # words by which a passage can reach beyond a piece in it
SAME = SHARED + SHINGLE - 1  # words in a row that make runs similar without any others
ROWS_AT_ONCE = 50_000
TEXTS_AT_ONCE = 2_000
START_BITS = 30  # of a start in a window's place; a text has fewer words than 2**30

_FACTORS = np.array([xxhash.xxh64_intdigest(bytes([k])) | 1 for k in range(2 * LENGTH)], "<u8")


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, with A-Z in lower case."""
    words = np.array((text or "").encode().lower().split(), object)
    return hash_array(words, categorize=False).astype("<u8", copy=False)


def shingle_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's five-word shingles, with A-Z in lower case."""
    return _shingles(word_hashes(text))


def _shingles(words: np.ndarray) -> np.ndarray:
    n_shingles = max(0, len(words) - SHINGLE + 1)
    hashes = np.zeros(n_shingles, "<u8")
    for i in range(SHINGLE):
        hashes = (hashes + words[i : i + n_shingles]) * _FACTORS[0]
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _over_runs(function: np.ufunc, values: np.ndarray, run: int) -> np.ndarray:
    """Least or greatest value of every ``run`` neighbours along the last axis."""
    covered = 1
    while covered < run:
        step = min(covered, run - covered)
        values = function(values[..., :-step], values[..., step:])
        covered += step
    return values


def compact_windows(hashes: np.ndarray, run: int = RUN) -> tuple[np.ndarray, ...]:
    """Nodes of Cartesian trees whose range holds at least ``run`` hashes.

    ``hashes`` has one row for each tree.  The result gives the nodes' trees,
    least hashes, first and last starts: the runs of exactly that length which
    have this least hash begin in that interval.  Those of one node lie side by
    side, so the least hashes of all runs in order give the nodes, and smaller
    ones need not be built.  Neighbours with the same hash are one window.
    """
    least = _over_runs(np.minimum, hashes, run)
    opens = np.ones(least.shape, bool)
    opens[:, 1:] = least[:, 1:] != least[:, :-1]
    tree, first = np.nonzero(opens)
    # A window ends before the next one of its tree, the last one at the end.
    last = np.append(first[1:], 0) - 1
    last[last < 0] = least.shape[1] - 1
    return tree, least[tree, first], first, last


def pieces(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the pieces by which texts are matched.

    Of the pieces in ``UNBROKEN`` shingles in a row the one with the least hash is
    taken, so texts that share so many in a row have a piece of them in common.
    """
    sums = np.concatenate([np.zeros(1, "<u8"), hashes.cumsum(dtype="<u8")])
    found = (sums[PIECE:] - sums[:-PIECE]) * _FACTORS[0]
    found ^= found >> np.uint64(32)
    within = UNBROKEN - PIECE + 1
    # A piece is taken if it is the least of any run it lies in, so of the one with the greatest least.
    least = np.zeros(len(found) + within - 1, "<u8")
    least[within - 1 : len(found)] = _over_runs(np.minimum, found, within)
    chosen = np.flatnonzero(_over_runs(np.maximum, least, within) == found)
    return found[chosen], chosen


def _piece_places(at: np.ndarray, n_shingles: int) -> np.ndarray:
    """Places, as of windows, of the runs that hold the pieces at ``at``."""
    first, last = (at - AROUND).clip(min=0), at.clip(max=n_shingles - RUN)
    return (HASHES << 2 * START_BITS) + (first << START_BITS) + last


def _windows(docs: DataFrame) -> DataFrame:
    """key, doc_id, size in shingles and place of each window.

    The place holds the interval of starts and, above it, the number of the hash
    function; pieces have the number after the last function's.
    """

    def table(parts: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, sizes, keys, places = zip(*parts)
        n_rows = list(map(len, keys))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(keys).view("<i8")),
                pa.array(np.repeat(np.array(ids, "<i8"), n_rows)),
                pa.array(np.repeat(np.array(sizes, "<i4"), n_rows)),
                pa.array(np.concatenate(places)),
            ],
            names=["key", "doc_id", "size", "place"],
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                hashes = shingle_hashes(text.as_py())
                if len(hashes) < RUN:
                    continue
                mixed = hashes * _FACTORS[:HASHES, None]
                mixed ^= mixed >> np.uint64(32)
                number, key, first, last = compact_windows(mixed)
                place = (number << 2 * START_BITS) + (first << START_BITS) + last
                piece, at = pieces(hashes)
                for keys, places in ((key, place), (piece, _piece_places(at, len(hashes)))):
                    parts.append((doc_id, len(hashes), keys, places))
                    waiting += len(keys)
                if waiting >= ROWS_AT_ONCE:
                    yield table(parts)
                    parts, waiting = [], 0
        if parts:
            yield table(parts)

    return docs.filter("doc_id is not null").mapInArrow(find, "key long, doc_id long, size int, place long")


def alike_around(keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose text is similar to that of an earlier row, and the earlier ones.

    A row has a piece's key and the hashes of its words and of ``AROUND`` words on
    either side.  Rows are in one class if ``SAME`` words in a row are the same, or
    a passage's words but for one; the first row of each class stands for it.
    Among rows with the same words throughout, only the first is in other classes.
    """
    n_piece = PIECE + SHINGLE - 1
    own = keys.view("<u8") * _FACTORS[1]
    number, _ = pd.factorize((words * _FACTORS[: words.shape[1]]).sum(axis=1, dtype="<u8") + own)
    different = np.unique(number, return_index=True)[1]
    copies = np.flatnonzero(different[number] != np.arange(len(keys)))
    pairs = [copies * len(keys) + different[number[copies]]]
    # A piece with the same words around it everywhere has no other classes.
    different = different[pd.Series(keys[different]).duplicated(keep=False).to_numpy()]
    if not len(different):
        return copies, pairs[0] % len(keys)
    words, own = words[different], own[different]

    def add(classes: np.ndarray) -> None:
        number, _ = pd.factorize((classes + own[:, None]).ravel())
        row = np.repeat(different, classes.shape[1])
        first = np.empty(number.max(initial=-1) + 1, np.int64)
        first[number[::-1]] = row[::-1]
        later = first[number] != row
        pairs.append(pd.unique(row[later] * len(keys) + first[number[later]]))

    # The edited word is behind the piece, or before it in the reversed text.
    for side in (words, words[:, ::-1]):
        for start in range(AROUND + 1):
            run = side[:, start : start + LENGTH].astype("<u8")
            before = (run[:, :-1] * _FACTORS[: LENGTH - 1]).cumsum(axis=1, dtype="<u8")
            # Each word left out in turn, then the last one.
            after = (run[:, :0:-1] * _FACTORS[LENGTH - 2 :: -1]).cumsum(axis=1, dtype="<u8")[:, ::-1]
            edited = np.arange(AROUND - start + n_piece, LENGTH - SHINGLE)
            add(np.hstack([before[:, edited - 1] + after[:, edited], before[:, -1:]]))
    for start in range(AROUND + n_piece - SAME, AROUND + 1):
        add((words[:, start : start + SAME] * _FACTORS[:SAME]).sum(axis=1, dtype="<u8")[:, None])
    pairs = pd.unique(np.concatenate(pairs))
    return pairs // len(keys), pairs % len(keys)


def _matched_in_classes(crowded: DataFrame, texts: DataFrame) -> DataFrame:
    """doc_id, other_id and place where texts with a piece in common are similar.

    ``crowded`` has the doc_id and key of pieces that several texts hold.
    """

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, wanted, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "keys", "text"))):
                words = word_hashes(text)
                hashes = _shingles(words)
                if len(hashes) < RUN:
                    continue
                keys, at = pieces(hashes)
                held = np.isin(keys.view("<i8"), np.array(wanted, "<i8"))
                keys, at = keys[held], at[held]
                # Nothing equals what lies beyond the ends of a text.
                beyond = np.random.default_rng(doc_id % 2**63).integers(2**32, size=2 * AROUND, dtype="<u4")
                words = np.concatenate([beyond[:AROUND], words.astype("<u4"), beyond[AROUND:]])
                around = np.lib.stride_tricks.sliding_window_view(words, 2 * AROUND + PIECE + SHINGLE - 1)[at]
                around = [x.tobytes() for x in around]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys.view("<i8")),
                        pa.array(np.full(len(at), len(hashes), "<i4")),
                        pa.array(np.full(len(at), doc_id, "<i8")),
                        pa.array(_piece_places(at, len(hashes))),
                        pa.array(around, pa.binary()),
                    ],
                    names=["key", "size", "doc_id", "place", "words"],
                )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table) -> pa.RecordBatch:
            keys, ids, places = (table[c].to_numpy() for c in ("key", "doc_id", "place"))
            words = np.frombuffer(b"".join(table["words"].to_pylist()), "<u4").reshape(len(keys), -1)
            row, first = alike_around(keys, words)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[row], ids[first], places[row])], names=["doc_id", "other_id", "place"])

        waiting, n_rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch["key"].to_numpy()
            # Texts with the last key may go on in the next batch.
            last = int(np.searchsorted(keys, keys[-1]))
            if n_rows + last >= TEXTS_AT_ONCE and (last or waiting[-1]["key"][-1].as_py() != keys[0]):
                yield pairs(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting, n_rows, batch = [], 0, batch.slice(last)
            waiting.append(batch)
            n_rows += batch.num_rows
        if waiting:
            yield pairs(pa.Table.from_batches(waiting))

    wanted = crowded.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    found = wanted.join(texts, "doc_id").select("doc_id", "keys", "text")
    found = found.mapInArrow(surroundings, "key long, size int, doc_id long, place long, words binary")
    found = found.repartition("key").sortWithinPartitions("key", "size", "doc_id")
    return found.mapInArrow(match, "doc_id long, other_id long, place long").filter("doc_id != other_id")


def _placed(place: int) -> dict[str, int]:
    """Number of the hash function, first and last start of a window."""
    starts = (1 << START_BITS) - 1
    return {"number": place >> 2 * START_BITS, "first": place >> START_BITS & starts, "last": place & starts}


def _agreed_starts(spans: list[dict], n_starts: int) -> np.ndarray:
    """Whether enough hash functions, or a piece, agree on the run at each start."""
    change = np.zeros((HASHES + 1, n_starts + 1), np.int64)
    number, first, last = np.array([(x["number"], x["first"], x["last"]) for x in spans], np.int64).reshape(-1, 3).T
    np.add.at(change, (number, first), 1)
    np.add.at(change, (number, last + 1), -1)
    agreed = change[:, :-1].cumsum(axis=1) > 0
    return (agreed[:HASHES].sum(axis=0) >= AGREEING) | agreed[HASHES]


def _distinct_in_runs(places: np.ndarray, previous: np.ndarray, n_starts: int) -> np.ndarray:
    """Number of different shingles at ``places`` in the run from each start.

    A shingle counts in the runs that hold it but not its previous occurrence.
    """
    first = np.maximum(previous[places], places - RUN) + 1
    change = np.bincount(np.minimum(first, n_starts), minlength=n_starts + 1)
    change -= np.bincount(np.minimum(places + 1, n_starts), minlength=n_starts + 1)
    return change[:-1].cumsum()


def _followed(hashes: np.ndarray, others: np.ndarray, shift: int) -> np.ndarray:
    """Starts whose run goes on in the other text ``shift`` places further, or up
    to a shingle's length beside it, where words were put in or left out."""
    near = np.zeros(len(hashes), bool)
    for by in range(shift - SHINGLE, shift + SHINGLE + 1):
        low, high = max(0, -by), min(len(hashes), len(others) - by)
        if low < high:
            near[low:high] |= hashes[low:high] == others[low + by : high + by]
    in_run = np.concatenate([[0], near.cumsum()])
    return in_run[RUN:] - in_run[:-RUN] >= SHARED


@dataclass(frozen=True)
class Compared:
    """A text with which others are compared, and what all comparisons need of it."""

    hashes: np.ndarray
    different: np.ndarray  # its different shingles in order
    number: np.ndarray  # of each shingle among them
    previous: np.ndarray  # place of the same shingle before, or -1
    sizes: np.ndarray  # different shingles in the run from each start

    @classmethod
    def of(cls, hashes: np.ndarray) -> Compared:
        different, number = np.unique(hashes, return_inverse=True)
        order = np.argsort(number, kind="stable")
        again = np.flatnonzero(np.diff(number[order]) == 0)
        previous = np.full(len(hashes), -1)
        previous[order[again + 1]] = order[again]
        sizes = _distinct_in_runs(np.arange(len(hashes)), previous, len(hashes) - RUN + 1)
        return cls(hashes, different, number, previous, sizes)


def shared_passages(
    hashes: np.ndarray, others: np.ndarray | Compared, spans: list[dict], similarity: float = SIMILARITY
) -> list[tuple[int, int, int, float]]:
    """Passages of one text that the other has too: first word, end word, first
    word in the other text and similarity (Jaccard, of the best run).

    A run is compared with every place of the other text, so a partial quotation
    there does not hide the whole passage.
    """
    other = others if isinstance(others, Compared) else Compared.of(others)
    others, different, number, previous, sizes = other.hashes, other.different, other.number, other.previous, other.sizes
    at = np.minimum(np.searchsorted(different, hashes), len(different) - 1)
    common = different[at] == hashes
    in_run = np.concatenate([[0], common.cumsum()])
    in_run = in_run[RUN:] - in_run[:-RUN]
    # At this similarity, runs of equal length share at least so many shingles.
    free = in_run >= 2 * similarity / (1 + similarity) * RUN - 1e-9
    likely = free & _agreed_starts(spans, len(in_run))
    if not likely.any():
        return []
    n_starts = len(others) - RUN + 1

    place, alike, left = np.zeros(len(likely), np.int64), np.zeros(len(likely)), likely.copy()
    while left.any():
        best = int(np.where(left, in_run, -1).argmax())
        wanted = np.zeros(len(different), bool)
        wanted[at[best : best + RUN][common[best : best + RUN]]] = True
        both = _distinct_in_runs(np.flatnonzero(wanted[number]), previous, n_starts)
        either = len(np.unique(hashes[best : best + RUN])) + sizes - both
        start = int((both / either).argmax())
        if both[start] < similarity * either[start]:
            # One start further, a run has at most one more shingle in common and
            # one less in all: so many neighbours cannot be similar either.
            short = float((similarity * either - both).min()) / (1 + similarity)
            beside = max(0, int(np.ceil(short)) - 1)
            left[max(0, best - beside) : best + beside + 1] = False
            free[max(0, best - beside) : best + beside + 1] = False
            continue
        # The passage goes on beyond the starts on which windows agree.
        breaks = np.flatnonzero(~(free & _followed(hashes, others, start - best)))
        low = int(breaks[breaks < best].max(initial=-1)) + 1
        high = int(breaks[breaks > best].min(initial=len(left)))
        place[low:high] = np.arange(low, high) + start - best
        alike[low:high] = both[start] / either[start]
        left[low:high] = free[low:high] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[0], alike > 0, [0]])))
    return [
        (low, high - 1 + LENGTH, max(0, int(place[low])), float(alike[low:high].max()))
        for low, high in edges.reshape(-1, 2).tolist()
    ]


def _copies(texts: DataFrame) -> DataFrame:
    """Documents whose whole text another one has too, with the smallest such id
    and the number of words.  An id with several texts is not among them."""
    n_words = F.regexp_count("text", F.lit(r"[^ \t-\r]+")).cast("long").alias("end_word")
    told = F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text"), n_words)
    told = texts.filter("doc_id is not null and text is not null").select("doc_id", told.alias("told"))
    told = told.groupBy("doc_id").agg(F.min("told").alias("told"), F.max("told").alias("_last")).filter("told = _last").drop("_last")
    same = told.groupBy("told").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("_last"))
    same = same.filter("other_id != _last").drop("_last")
    return told.join(same, "told").filter("doc_id != other_id").select("doc_id", "told.end_word", "other_id")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that a document shares with another.

    Columns doc_id, start_word, end_word (exclusive), other_id, other_start and
    similarity.  The shortest document of a class (then the smallest id) stands for
    all, and every other one is compared with it: a passage in a million documents
    gives a million rows, not their square.  Any two documents that share a
    passage, with at most one word of 50 edited, are in a class together, so both
    have a row with the same other document, or one has a row with the other.
    A copy of a whole text has one row, with the smallest id of that text; what
    holds for that document holds for the copy.
    Rows without an id or with fewer than 50 words have no passages; of rows
    that repeat an id, each is compared.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    copies = materialized(_copies(texts))
    in_order = Window.partitionBy("key").orderBy("size", "doc_id")
    everyone = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    matched = _windows(texts).withColumns({
        "other_id": F.first("doc_id").over(everyone),
        "n": F.count("key").over(everyone),
        "shared": F.min("doc_id").over(everyone) != F.max("doc_id").over(everyone),
    })
    matched = matched.filter("shared")
    # Where just two texts hold a piece, they are compared as they are.
    crowded = (F.shiftright("place", 2 * START_BITS) == HASHES) & (F.col("n") > 2)
    matched = matched.select("key", "doc_id", "place", "other_id", crowded.alias("crowded"))
    # The shuffle files of windows go as soon as the matches are written, and so
    # on; the texts moved next need the space.
    conf, cleanup = docs.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup)
    conf.set(cleanup, "true")
    try:
        matched = matched.filter("crowded or doc_id != other_id")
        matched = materialized(matched.join(copies.select("doc_id"), "doc_id", "left_anti"))
        alike = _matched_in_classes(matched.filter("crowded").select("doc_id", "key"), texts)
        pairs = matched.filter("not crowded").select("doc_id", "other_id", "place").unionByName(alike)
        pairs = pairs.groupBy("doc_id", "other_id").agg(F.collect_set("place").alias("spans"))
        numbers = F.array_distinct(F.transform("spans", lambda x: F.shiftright(x, 2 * START_BITS)))
        agreed = (F.size(numbers) >= AGREEING) | F.array_contains(numbers, HASHES)
        pairs = materialized(pairs.filter(agreed))
    finally:
        conf.set(cleanup, before)

    names = ["doc_id", "start_word", "end_word", "other_id", "other_start", "similarity"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        other_text, others = None, None
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                doc_id, other_id, spans, text, other = (batch[c][i].as_py() for c in batch.schema.names)
                if other != other_text:
                    other_text, others = other, shingle_hashes(other)
                    others = Compared.of(others) if len(others) >= RUN else None
                hashes = shingle_hashes(text)
                if others is None or len(hashes) < RUN:
                    continue
                spans = [x for x in map(_placed, spans) if x["last"] <= len(hashes) - RUN]
                for start, end, other_start, alike in shared_passages(hashes, others, spans):
                    rows.append((doc_id, start, end, other_id, other_start, alike))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=names)

    others = texts.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text"))
    both = pairs.join(texts, "doc_id").join(others, "other_id")
    both = both.select("doc_id", "other_id", "spans", "text", "other_text")
    schema = "doc_id long, start_word long, end_word long, other_id long, other_start long, similarity double"
    start, alike = F.lit(0).cast("long"), F.lit(1.0)
    copied = copies.filter(F.col("end_word") >= LENGTH).select(
        "doc_id", start.alias("start_word"), "end_word", "other_id", start.alias("other_start"), alike.alias("similarity")
    )
    return both.mapInArrow(compare, schema).unionByName(copied)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another one."""
    return repeated_passages(documents(spark, data_dir))
