"""A hidden Markov language model, trained on a corpus and used to score texts.

Words are emitted by a few latent states (languages, registers, kinds of junk)
that follow one another.  Baum-Welch trains them: every partition computes the
expected counts of its texts, Spark adds them up, and the sums give the next
model.  A text's score is its exact log10 probability by the scaled forward
recursion over all its words and the end of the text.

Only common words have emission probabilities of their own in each state, so
that the model has a bounded size.  All others share one symbol, and each keeps
its own share of that symbol, taken from its count over the whole corpus.  Those
counts form a table that grows with the corpus; rare words find them by a join.
As common words never take part in it, no key of the join is hot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot.llm.columns import documents, limit_batches
from armslot.plans.grains import materialized

STATES = 16
ITERATIONS = 4
# At most so many words have emission probabilities of their own.
COMMON_WORDS = 65_536
# The first symbols: the end of a text and any word that is not common.
END, RARE, FIRST_WORD = 0, 1, 2
# Weight, in words, of the corpus-wide frequencies in each state's emissions, and
# the probability of staying in a state before training.
PRIOR_WORDS = 200.0
STAY = 0.9
# Symbols processed in lockstep, and distinct words counted before they are passed on.
LOCKSTEP = 500_000
COUNTED = 200_000

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a text (runs without ASCII white space) with A-Z in lower case."""
    return text.translate(_LOWER).split() if text else []


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    return (text.as_py() for text in batch.column("text").cast(pa.binary()))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (UTF-8) and ``n``, its occurrences in the column ``text``.

    Partitions pass on counts, not words, so a frequent word is no hot key."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in _texts(batch):
                found.update(words_of(text))
                if len(found) > COUNTED:
                    yield table()
                    found.clear()
        yield table()

    counted = texts.select("text").mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Word counts of the training texts.

    ``counts`` is the table of all words; ``common`` are the most frequent ones,
    with their counts in ``common_counts``."""

    counts: DataFrame
    n_texts: int
    n_words: int
    n_distinct: int
    common: list[bytes]
    common_counts: np.ndarray

    @property
    def n_tokens(self) -> int:
        """Words and ends of texts."""
        return self.n_words + self.n_texts

    @property
    def n_types(self) -> int:
        """Distinct words, and the end if there is a text."""
        return self.n_distinct + (self.n_texts > 0)

    @property
    def rare_words(self) -> tuple[int, int]:
        """Occurrences and number of the words that are not common."""
        return self.n_words - int(self.common_counts.sum()), self.n_distinct - len(self.common)

    @property
    def frequencies(self) -> np.ndarray:
        """Share of each symbol in the training texts; none is zero."""
        seen = np.concatenate([[self.n_texts + 1, self.rare_words[0] + 1], self.common_counts]).astype(float)
        return seen / seen.sum()


def build_vocabulary(texts: DataFrame, common_words: int = COMMON_WORDS) -> Vocabulary:
    """Count the words of all texts; at most ``common_words`` become common.

    These are the words above some count, so that ties are not cut.  The count is
    found from a histogram over eighths of powers of two."""
    counts = materialized(count_words(texts))
    # An end is counted for each text, an empty or null one too.
    n_texts = texts.count()
    level = F.floor(F.log2("n") * 8)
    histogram = counts.groupBy(level.alias("level")).agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).collect()
    lowest, taken = None, 0
    for row in sorted(histogram, key=lambda r: -r["level"]):
        taken += row["kinds"]
        if taken > common_words:
            break
        lowest = row["level"]
    chosen = [] if lowest is None else counts.where(level >= lowest).collect()
    chosen.sort(key=lambda r: (-r["n"], r["word"]))
    return Vocabulary(
        counts,
        n_texts,
        sum(r["n"] for r in histogram),
        sum(r["kinds"] for r in histogram),
        [bytes(r["word"]) for r in chosen],
        np.array([r["n"] for r in chosen], np.int64),
    )


def encode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the column ``text`` by ``symbols``, ending with END; ``rare``, the
    words behind RARE in order; ``n_tokens``; and, over the common words and the
    end, ``n_known`` and ``log_count``, the sum of log10(count + 1)."""
    symbol_of = {word: FIRST_WORD + i for i, word in enumerate(vocabulary.common)}
    seen = np.concatenate([[vocabulary.n_texts, 0], vocabulary.common_counts])
    held = rows.sparkSession.sparkContext.broadcast((symbol_of, np.log10(seen + 1.0), seen > 0))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_of, log_count, known = held.value
        find = symbol_of.get
        for batch in batches:
            symbols, rare, figures = [], [], []
            for text in _texts(batch):
                found = words_of(text)
                codes = np.fromiter((find(w, RARE) for w in found), np.int32, len(found))
                rare.append([found[i] for i in np.flatnonzero(codes == RARE).tolist()])
                codes = np.append(codes, np.int32(END))
                symbols.append(codes)
                figures.append((len(codes), int(known[codes].sum()), float(log_count[codes].sum())))
            stops = np.cumsum([0, *map(len, symbols)], dtype=np.int32)
            flat = np.concatenate(symbols) if symbols else np.empty(0, np.int32)
            n_tokens, n_known, log_counts = zip(*figures) if figures else ((), (), ())
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name) for name in kept),
                    pa.ListArray.from_arrays(pa.array(stops), pa.array(flat)),
                    pa.array(rare, pa.list_(pa.binary())),
                    pa.array(n_tokens, pa.int64()),
                    pa.array(n_known, pa.int64()),
                    pa.array(log_counts, pa.float64()),
                ],
                [*kept, "symbols", "rare", "n_tokens", "n_known", "log_count"],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    added = "symbols array<int>, rare array<binary>, n_tokens long, n_known long, log_count double"
    return rows.mapInArrow(code, f"{kept}, {added}")


# ----------------------------------------------------------------------------
# Forward and backward recursions over many texts in lockstep.


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities of the first state, of moving between states, and of each
    symbol in each state (one row per state)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @cached_property
    def _single(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return tuple(np.ascontiguousarray(x, np.float32) for x in (self.start, self.move, self.emit))

    def forward(self, lot: Lot) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """State probabilities after each symbol, given the text so far; the
        probability of each symbol given those before it; and its emissions."""
        start, move, emit = self._single
        shown = np.take(emit, lot.symbols, axis=1)
        states, scale = np.empty_like(shown), np.empty(len(lot.symbols), np.float32)
        expected = np.repeat(start[:, None], lot.n_texts, axis=1)
        for a, b in zip(lot.bounds, lot.bounds[1:]):
            now = expected[:, : b - a] * shown[:, a:b]
            total = now.sum(axis=0)
            now /= total
            states[:, a:b], scale[a:b] = now, total
            expected = move.T @ now
        return states, scale, shown

    def log10_probability(self, lot: Lot) -> np.ndarray:
        """Exact log10 probability of each text's symbols."""
        return lot.sum_by_text(np.log10(self.forward(lot)[1].astype(float)))

    def expected_counts(self, lot: Lot) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected number of first states, moves and emissions in the texts."""
        _, move, emit = self._single
        states, scale, shown = self.forward(lot)
        shown /= scale
        after = np.ones((len(move), lot.n_texts), np.float32)
        moves = np.zeros(move.shape)
        for t in range(len(lot.bounds) - 2, -1, -1):
            a, b = lot.bounds[t], lot.bounds[t + 1]
            ahead = shown[:, a:b] * after[:, : b - a]
            states[:, a:b] *= after[:, : b - a]
            after[:, : b - a] = move @ ahead
            if t:
                before = lot.bounds[t - 1]
                moves += states[:, before : before + b - a] @ ahead.T
        emissions = np.stack([np.bincount(lot.symbols, weights=row, minlength=emit.shape[1]) for row in states])
        return states[:, : lot.n_texts].sum(axis=1, dtype=float), moves * move, emissions


class Lot:
    """Texts laid side by side: all first symbols, then all second ones, and so on.

    The longest text comes first, so that those still running at any step are the
    leading ones."""

    def __init__(self, texts: list[np.ndarray]):
        lengths = np.array([len(t) for t in texts])
        self._order = np.argsort(-lengths, kind="stable")
        running = np.searchsorted(-lengths[self._order], -np.arange(lengths.max()), side="left")
        starts = np.concatenate([[0], np.cumsum(running)])
        self.n_texts, self.bounds = len(texts), starts.tolist()
        self.symbols = np.empty(starts[-1], np.int32)
        self._text = np.empty(starts[-1], np.int32)
        for place, i in enumerate(self._order):
            at = starts[: lengths[i]] + place
            self.symbols[at], self._text[at] = texts[i], i

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._text, weights=values, minlength=self.n_texts)


def _lots(batch: pa.RecordBatch) -> Iterator[tuple[int, Lot]]:
    """The texts of a batch in lots of about LOCKSTEP symbols, each with the
    position of its first text."""
    column = batch.column("symbols")
    stops, flat = column.offsets.to_numpy(), column.values.to_numpy()
    first = 0
    for i in range(len(column)):
        if i + 1 == len(column) or stops[i + 2] - stops[first] > LOCKSTEP:
            yield first, Lot([flat[stops[j] : stops[j + 1]] for j in range(first, i + 1)])
            first = i + 1


def first_model(frequencies: np.ndarray, states: int) -> HiddenMarkovModel:
    """States that stay, each preferring words drawn at random with a fixed seed."""
    drawn = np.random.default_rng(0).dirichlet(np.ones(states), len(frequencies)).T
    emit = frequencies * drawn
    move = np.full((states, states), (1 - STAY) / max(1, states - 1))
    np.fill_diagonal(move, STAY if states > 1 else 1.0)
    return HiddenMarkovModel(np.full(states, 1 / states), move, emit / emit.sum(axis=1, keepdims=True))


def improved(encoded: DataFrame, model: HiddenMarkovModel, frequencies: np.ndarray) -> HiddenMarkovModel:
    """One Baum-Welch iteration over all texts of ``encoded``.

    Each partition returns a row per symbol it holds with the expected number of
    emissions by state, and rows with negative numbers for moves and first states.
    Their sums are as large as the model, whatever the size of the corpus."""
    states, held = len(model.start), encoded.sparkSession.sparkContext.broadcast(model)
    names = [f"state_{k}" for k in range(states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        sums = [np.zeros(x.shape) for x in (model.start, model.move, model.emit)]
        for batch in batches:
            for _, lot in _lots(batch):
                for total, more in zip(sums, model.expected_counts(lot)):
                    total += more
        starts, moves, emissions = sums
        met = np.flatnonzero(emissions.any(axis=0))
        numbers = np.concatenate([met, -1 - np.arange(states + 1)])
        rows = np.concatenate([emissions[:, met].T, moves, starts[None]])
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), *map(pa.array, rows.T.copy())], ["number", *names])

    parts = encoded.select("symbols").mapInArrow(count, ", ".join(["number long", *(f"{n} double" for n in names)]))
    summed = parts.groupBy("number").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    held.unpersist()
    numbers = summed["number"].to_numpy()
    values = np.stack([summed[n].to_numpy() for n in names])
    emissions, others = np.zeros(model.emit.shape), np.zeros((states + 1, states))
    emissions[:, numbers[numbers >= 0]] = values[:, numbers >= 0]
    others[-1 - numbers[numbers < 0]] = values[:, numbers < 0].T
    moves, starts = others[:-1] + 1, others[-1] + 1
    emit = (emissions + PRIOR_WORDS * frequencies) / (emissions.sum(axis=1, keepdims=True) + PRIOR_WORDS)
    return HiddenMarkovModel(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emit)


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES, iterations: int = ITERATIONS) -> HiddenMarkovModel:
    """The model after ``iterations`` passes over all texts of ``encoded``."""
    model = first_model(vocabulary.frequencies, states)
    for _ in range(iterations):
        model = improved(encoded, model, vocabulary.frequencies)
    return model


def forward_scores(encoded: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """``row`` and ``log_symbols``, the log10 probability of its symbols."""
    held = encoded.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows)
            for first, lot in _lots(batch):
                found[first : first + lot.n_texts] = held.value.log10_probability(lot)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found)], ["row", "log_symbols"])

    return encoded.select("row", "symbols").mapInArrow(score, "row long, log_symbols double")


def score_texts(
    docs: DataFrame,
    training: Column,
    key: str = "doc_id",
    text: str = "text",
    states: int = STATES,
    iterations: int = ITERATIONS,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Train on the rows that fulfil ``training`` and score all rows.

    Returns per row the key; ``held_out`` (not trained on); ``n_tokens`` (words and
    the end); ``n_known``, those seen in training; ``train_tokens``, all training
    tokens; ``base_score``, the log10 probability by word frequencies with one
    added to each count; and ``score``, that by the hidden Markov model.

    A null text counts as empty: its only token is the end.  A null ``training``
    is false.  Repeated rows and keys are scored one by one and count in training
    as often as they occur.  Without any training row both scores still are
    probabilities, of words never seen.  Other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(training, F.lit(False)).alias("trained"), F.col(text).alias("text"))
    words = build_vocabulary(rows.where("trained"), common_words)
    # Texts of similar length run in lockstep, hence the sort.  Once written, the
    # numbers of the rows stay the same whatever is computed again.
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    encoded = materialized(encode(numbered, words).sortWithinPartitions("n_tokens"))
    model = train(encoded.where("trained"), words, states, iterations)

    # Rare words look up their counts; a word without one was never seen.
    uses = encoded.select("row", F.explode("rare").alias("word"))
    found = uses.join(words.counts, "word").groupBy("row")
    found = found.agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log_count"))
    scored = encoded.drop("symbols").withColumn("n_rare", F.size("rare")).drop("rare")
    scored = scored.join(forward_scores(encoded, model), "row").join(found, "row", "left")
    rare_log_count = F.coalesce("rare_log_count", F.lit(0.0))
    occurrences, kinds = words.rare_words
    return scored.select(
        F.col("key").alias(key),
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words.n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_count") + rare_log_count - F.col("n_tokens") * float(np.log10(words.n_tokens + words.n_types + 1))).alias("base_score"),
        (F.col("log_symbols") + rare_log_count - F.col("n_rare") * float(np.log10(occurrences + kinds + 1))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a seventh of them, chosen by the checksum of their
    ids, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(documents(spark, data_dir), ~held_out)
