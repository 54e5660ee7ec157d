"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  Within it, a document's expected number
of copies rises with the logarithm of its length, up to a limit.  Whole copies
are certain; for the rest, documents are ranked by random odds divided by
inclusion odds, (u / (1 - u)) / (p / (1 - p)), and taken in that order until the
source's target is met.  The draw u is a hash of the row, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armslot.llm.columns import count_words, documents
from armslot.plans.grains import materialized

WEIGHTS = (5, 2, 1)
PERCENT = 150
MOST_COPIES = 2
BINS = 1024  # per unit of rank


def shared_out(items: DataFrame, group: list[str], weight: str, most: str, total: Column, name: str) -> DataFrame:
    """``items`` with their share of ``total`` by weight, none above ``most``.

    What the limited items leave is shared again by weight until no item is
    above its limit; if the total exceeds all limits, every item is at its own.
    In ascending order of limit / weight, the level total / weight left after
    the items before rises exactly as long as these are limited, so the final
    level is its maximum.
    """
    ordered = Window.partitionBy(*group).orderBy(F.col(most) / F.col(weight), weight, most)
    before, after = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum(weight).over(after)
    highest = F.max("_level").over(Window.partitionBy(*group))
    return (
        items.withColumn("_level", level)
        .withColumn(name, F.least(F.col(most).cast("double"), F.greatest(F.col(weight) * highest, F.lit(0.0))))
        .drop("_level")
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...], percent: int, most_copies: int) -> DataFrame:
    """source, source_size and target of each source, from rows of (source, size).

    Sources in code point order, null last, weigh ``weights`` in turn.  The
    table has one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number - 1) % len(weights) + 1)
    weighed = sources.withColumn("weight", weight).withColumn("most", most_copies * F.col("source_size"))
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0))) * F.lit(percent) / 100
    weighed = weighed.withColumn("total", total)
    return shared_out(weighed, [], "weight", "most", F.col("total"), "target").select("source", "source_size", "target")


def _rank(draw: Column, chance: Column) -> Column:
    """Logarithm of random odds over inclusion odds: evenly spread at any chance."""
    return F.when(chance > 0, F.log2(draw * (1 - chance) / ((1 - draw) * chance)))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    percent: int = PERCENT,
    most_copies: int = MOST_COPIES,
) -> DataFrame:
    """``docs`` as a column ``row`` (struct) with size, source_size, target and copies.

    ``copies`` says how often the mix takes the row.  The mix has ``percent`` of
    the words of ``docs``.  Rows without words are never taken.  Rows equal in
    id and text share one draw and are taken or left together.  Only narrow
    (source, size, draw) rows are shuffled; the results are tables of one row
    for each source and length class, which Spark joins to the documents by
    their measured size.
    """
    draw = (F.shiftrightunsigned(F.xxhash64("text", "doc_id"), 11) + 0.5) / float(1 << 53)
    size = count_words(F.col("text"))
    length_class = F.floor(F.log2(F.col("size") + 1)).cast("int").alias("length_class")
    drawn = materialized(docs.select("source", size.alias("size"), draw.alias("draw")))
    sized = drawn.select("source", "size", length_class, "draw")

    # Whole copies and chance of one more, for each source and length class.
    targets = materialized(source_targets(drawn, weights, percent, most_copies))
    classes = sized.groupBy("source", "length_class").agg(F.sum("size").alias("class_size")).filter("class_size > 0")
    classes = classes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    classes = classes.withColumn("weight", F.col("length_class") * F.col("class_size").cast("double"))
    classes = classes.withColumn("most", most_copies * F.col("class_size"))
    shared = shared_out(classes, ["source"], "weight", "most", F.col("target"), "words")
    expected = F.round(F.col("words") / F.col("class_size"), 9)
    plan = shared.select(
        F.struct("source", "length_class").alias("_class"),
        F.col("target"),
        F.floor(expected).alias("whole"),
        (expected - F.floor(expected)).alias("chance"),
        (F.floor(expected) * F.col("class_size")).alias("whole_words"),
    )
    plan = materialized(plan)

    # The rank up to which documents are taken, for each source.  A histogram of
    # ranks finds the bin where the target is met; only that bin is sorted.
    in_class = F.struct("source", "length_class") == F.col("_class")
    ranked = sized.join(plan.filter("chance > 0"), in_class).select(
        "source", "size", _rank(F.col("draw"), F.col("chance")).alias("rank")
    )
    ranked = materialized(ranked.withColumn("bin", F.floor(F.col("rank") * BINS)))
    certain = plan.groupBy(F.col("_class.source").alias("_source")).agg(
        (F.first("target") - F.sum("whole_words")).alias("missing")
    )
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    bins = bins.withColumn("before", running - F.col("words")).join(
        certain, F.col("source").eqNullSafe(F.col("_source"))
    )
    met = bins.filter((F.col("before") <= F.col("missing")) & (F.col("missing") < F.col("before") + F.col("words")))
    met = materialized(met.select(F.struct("source", "bin").alias("_bin"), "before", "missing"))
    last = ranked.join(met, F.struct("source", "bin") == F.col("_bin"))
    in_order = Window.partitionBy("source").orderBy("rank")
    reached = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    # Nearest to the target: a document is taken if over half of it is missing.
    cuts = last.withColumn("taken", reached <= F.col("missing")).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("taken"), F.col("rank"))), F.first("_bin.bin") / BINS).alias("cut")
    )
    plan = plan.join(cuts, F.col("_class.source").eqNullSafe(F.col("source")), "left").drop("source")
    plan = materialized(plan.select("_class", "whole", "chance", F.coalesce("cut", F.lit(float("inf"))).alias("cut")))

    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs["source"].alias("source"),
        size.alias("size"),
        draw.alias("draw"),
    ).select("row", "source", "size", length_class, "draw")
    found = rows.join(plan, in_class, "left").join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    extra = F.coalesce(_rank(F.col("draw"), F.col("chance")) <= F.col("cut"), F.lit(False)).cast("long")
    copies = F.when(F.col("size") > 0, F.coalesce("whole", F.lit(0)) + extra).otherwise(0)
    return found.select("row", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, **choices) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    taken = mix(docs, **choices).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources takes, with its source's
    size and target."""
    mixed = mix(documents(spark, data_dir).select("doc_id", "source", "text"))
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
