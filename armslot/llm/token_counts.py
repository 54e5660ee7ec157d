"""Token counts by whole-token shortcut.

Most words of a text are tokens of the vocabulary as they stand.  Which
vocabulary strings encode alone as exactly one token is proved once, from the
tokenizer file; pre-tokens among them count as one by lookup, and only the rest
go through the merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from armslot.llm.columns import documents
from armslot.llm.pieces import STANDARD_CLASSES, TextTable, tokenizer_path

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The pre-tokens that the merges turn into exactly one token."""
    ends = (x.removesuffix(WORD_END) for x in tokenizer.get_vocab(with_added_tokens=False) if x.endswith(WORD_END))
    return frozenset(x for x in ends if x and len(tokenizer.model.tokenize(x)) == 1)


class TokenCounter:
    """Counts a text's tokens as the tokenizer would produce them."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        whole, merge = whole_tokens(tokenizer), tokenizer.model.tokenize
        with open(path, encoding="utf-8") as file:
            split = json.load(file)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for published, standard in STANDARD_CLASSES.items():
            split = split.replace(published, standard)
        special = {x.content: 1 for x in tokenizer.get_added_tokens_decoder().values()}
        self._table = TextTable(tokenizer, split, lambda x: 1 if x in whole else len(merge(x)), special)

    def count(self, text: str | None) -> int:
        return sum(self._table.values(text))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens of a text under the tokenizer file at ``path``.

    A null text counts as empty.  The file must lie at ``path`` on every
    machine; only counts and texts pass between Spark and Python, in Arrow
    batches, so memory does not depend on the size of the table.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(path)
        for texts in batches:
            yield pd.Series([counter.count(x) for x in texts], dtype="int64")

    return counted(text)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = documents(spark, data_dir)
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), tokenizer_path(VOCABULARY)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
