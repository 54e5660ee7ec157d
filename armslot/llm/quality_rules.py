"""Quality rules: a threshold table compiled into one Spark projection.

Each rule bounds one measure of a text.  :func:`assess` turns the whole table
into a single column expression, so a corpus is judged in one narrow pass with
no user functions and no shuffle, however long a single text is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot.llm.columns import WHITE_SPACE, documents, let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words by language, in lower case.
STOP_WORDS = {
    "en": "the of and to in is that it for was with as on be at by this are or an",
    "fr": "le la les de des du et un une en que qui est dans pour",
    "de": "der die das und den von zu mit sich auf ein eine ist im dem",
    "es": "el los las y del se por con para una su al lo como",
}


@dataclass(frozen=True)
class Rule:
    """Reject a text whose ``measure`` is below ``low`` or above ``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Too short, or more than a fifth of its words inside repeated passages.
BASE_RULES = (
    Rule("few_words", "n_words", low=10),
    Rule("repeats_itself", "repeat_percent", high=20),
)
RULES = BASE_RULES + (
    Rule("word_length", "mean_word_chars", low=2, high=20),
    Rule("symbols", "symbols_per_word", high=0.2),
    Rule("no_stop_words", "words_per_stop_word", high=25),
    Rule("repeated_lines", "dup_line_share", high=0.5),
)


def _repeated_words(found: Column) -> Column:
    """Words that lie in a five-word window found at least twice in the text.

    Windows are compared by 64-bit hash.  Most texts repeat none, which a hash
    set settles; for the others, sorting puts equal windows side by side, so
    the cost stays n log n for texts of any length.
    """

    def covered(starts: Column) -> Column:
        # Each repeated window adds the words up to the next one's start.
        steps = F.transform(
            starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        twice = F.filter(
            windows,
            lambda x, i: (F.get(windows, i - 1)["h"] == x["h"]) | (F.get(windows, i + 1)["h"] == x["h"]),
        )
        return let(F.sort_array(F.transform(twice, lambda x: x["p"])), covered)

    def counted(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(placed), repeated)
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(found) - WINDOW),
        lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(WINDOW)]),
    )
    return F.when(F.size(found) > WINDOW, let(hashes, counted)).otherwise(0).cast("long")


def _measures(text: Column, found: Column) -> Column:
    stop_words = sorted(set(" ".join(STOP_WORDS.values()).split()))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.trim(x, F.lit(WHITE_SPACE))) > 0)
    return F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        let(
            lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))
        ).alias("lines"),
        _repeated_words(found).alias("n_repeat_words"),
        F.size(F.filter(found, lambda w: F.lower(w).isin(stop_words))).alias("n_stop_words"),
    )


def _failed(values: dict[str, Column], rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a text breaks."""
    checks = []
    for rule in rules:
        value, broken = values[rule.measure], F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low)
        if rule.high is not None:
            broken = broken | (value > rule.high)
        checks.append(F.when(broken, F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def assess(text: Column, rules: tuple[Rule, ...] = RULES, lang: Column | None = None) -> Column:
    """Measures and verdict of a text as one struct column.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_stop_words, failed (names of broken rules) and kept.  A null text counts
    as an empty one, which breaks the rule on the number of words; ratios of a
    text without words are 0.  Stop words are expected only of texts whose
    ``lang`` has a list in ``STOP_WORDS``; for any other language, a null one or
    none given, words_per_stop_word is 0.
    """
    has_list = F.lit(False) if lang is None else F.coalesce(lang.isin(list(STOP_WORDS)), F.lit(False))

    def verdict(m: Column) -> Column:
        per_word = F.greatest(m["n_words"], F.lit(1))
        values = {
            "n_words": m["n_words"],
            "repeat_percent": 100 * m["n_repeat_words"] / per_word,
            "mean_word_chars": m["word_chars"] / per_word,
            "symbols_per_word": m["n_symbols"] / per_word,
            "words_per_stop_word": F.when(has_list, m["n_words"] / (m["n_stop_words"] + 1)).otherwise(0),
            "dup_line_share": m["lines"]["dup"] / F.greatest(m["lines"]["n"], F.lit(1)),
        }
        return let(
            _failed(values, rules),
            lambda failed: F.struct(
                m["n_words"].alias("n_words"),
                m["word_chars"].alias("word_chars"),
                m["n_symbols"].alias("n_symbols"),
                m["lines"]["dup"].cast("long").alias("n_dup_lines"),
                m["n_repeat_words"].alias("n_repeat_words"),
                m["n_stop_words"].cast("long").alias("n_stop_words"),
                failed.alias("failed"),
                (F.size(failed) == 0).alias("kept"),
            ),
        )

    text = F.coalesce(text, F.lit(""))
    return let(words(text), lambda found: let(_measures(text, found), verdict))


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, lang: str | None = None) -> DataFrame:
    """The rows whose text passes every rule, with their columns unchanged.

    ``lang`` names the column with the text's language, if there is one."""
    return docs.filter(assess(F.col(text), rules, F.col(lang) if lang else None)["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures, broken rules and verdict of every document.

    ``base_failed`` tells the rejections that any corpus would make (too short
    or repetitive) from those of the ratios.
    """
    found = documents(spark, data_dir).select("doc_id", assess(F.col("text"), lang=F.col("lang")).alias("q"))
    base = F.array(*[F.lit(rule.name) for rule in BASE_RULES])
    return found.select(
        "doc_id",
        *[F.col(f"q.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.arrays_overlap("q.failed", base).alias("base_failed"),
        "q.kept",
        "q.n_stop_words",
        F.array_join("q.failed", ",").alias("failed_rules"),
    )
