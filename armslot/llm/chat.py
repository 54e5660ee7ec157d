"""Chat formatting with one training example for each assistant turn.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Inside roles and
texts the control strings' opening ``<|`` is escaped as ``<\\|``, so no text can
end its turn or start another, and the original is recovered exactly.

Each assistant turn is the target of its own example: the conversation up to
and including that turn, with only the reply's text trainable.  All examples of
a conversation are prefixes of one transcript, which is kept as one row per
turn; an example is a row with the number of characters before it.  Storage
thus grows with the conversation's length, not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armslot.sources.tables import table_path

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Put a backslash before the bar of every ``<|``, also of escaped ones."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_turns(turns: DataFrame) -> DataFrame:
    """The transcript and the examples of conversations.

    ``turns`` has conv_id, turn, role and text; nulls count as empty.  Rows of a
    conversation are ordered by turn (null first), then role and text; repeated
    rows are turns of their own.  The result has, for each row:

    * conv_id and position, from 1;
    * formatted: the turn as it stands in the transcript;
    * context_chars: characters of the transcript before it;
    * loss_start and loss_end: for an assistant turn, the trainable characters
      within ``formatted`` (end exclusive, from 0); null for the others.

    Every row with a loss span is one example: its text is all ``formatted`` up
    to this row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    opening = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
    rows = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.length(opening).alias("start"),
        F.concat(opening, escape(text), F.lit(END)).alias("formatted"),
    )
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    length, is_target = F.length("formatted"), F.col("role") == "assistant"
    return rows.select(
        "conv_id",
        F.count("*").over(ordered).alias("position"),
        "formatted",
        (F.sum(length).over(ordered) - length).alias("context_chars"),
        F.when(is_target, F.col("start")).alias("loss_start"),
        F.when(is_target, length - len(END)).alias("loss_end"),
    )


def prefix_examples(formatted: DataFrame, with_rest: bool = False) -> DataFrame:
    """The examples written out: conv_id, position, text, loss_start, loss_end.

    Every example repeats the turns before its reply, so the output grows with
    the square of a conversation's turns; they are cut from the transcript where
    it was gathered, so what is moved does not.  Spans count from the start of the
    example's text.  ``with_rest`` adds the whole transcript, without a span, of
    conversations that do not end with a reply.
    """
    turn = F.struct("position", "formatted", "context_chars", "loss_start", "loss_end")
    gathered = formatted.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    is_rest = F.lit(with_rest) & (F.col("target.position") == F.size("turns"))
    targets = gathered.select("conv_id", "turns", F.explode("turns").alias("target"))
    targets = targets.where(F.col("target.loss_start").isNotNull() | is_rest)
    shown = F.slice("turns", 1, F.col("target.position").cast("int"))
    return targets.select(
        "conv_id",
        F.col("target.position").alias("position"),
        F.array_join(F.transform(shown, lambda x: x["formatted"]), "").alias("text"),
        *[(F.col("target.context_chars") + F.col(f"target.{c}")).alias(c) for c in ("loss_start", "loss_end")],
    )


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from the written-out examples alone.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline of each turn of
    the longest example), loss_chars and loss_sha256 (the trainable text of every
    example in order) and formatted_chars (length of the transcript).
    """
    examples = prefix_examples(formatted, with_rest=True)
    loss = unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    gathered = examples.groupBy("conv_id").agg(
        F.max_by("text", "position").alias("transcript"),
        F.sort_array(F.collect_list(F.struct("position", F.coalesce(loss, F.lit("")).alias("loss")))).alias("replies"),
    )

    def read(turn: Column) -> Column:
        parts = F.split(turn.substr(F.lit(len(TURN) + 1), F.length(turn)), r"<\|text\|>", 2)
        return F.concat(unescape(parts[0]), F.lit("\n"), unescape(parts[1]), F.lit("\n"))

    turns = F.split("transcript", r"<\|end\|>")  # with an empty part after the last turn
    n_turns = F.size(turns) - 1
    joined = gathered.select(
        "conv_id",
        n_turns.cast("long").alias("n_turns"),
        F.array_join(F.transform(F.slice(turns, F.lit(1), n_turns), read), "").alias("turns"),
        F.array_join(F.transform("replies", lambda x: x["loss"]), "").alias("loss"),
        F.length("transcript").cast("long").alias("formatted_chars"),
    )
    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``conversations`` table: conv_id, turn, role, text."""
    return spark.read.parquet(table_path(data_dir, "conversations"))
