"""BPE encoding and decoding with an automaton compiled from the merges.

The automaton reads tokens and accepts exactly the sequences that BPE produces.
It starts as one state with an arc for every byte, and each merge (a, b) adds
one gadget, in order of rank:

* wherever a path reads a then b, an arc for the joined token leads to the
  path's end;
* the state after a is copied without its arc for b, since that pair is now
  always joined.

States are never written out: a gadget records only the arc that was lost and
when, and whether a state has an arc follows by unwinding the gadgets that made
the two tokens.  Answers go into a transition table, which then drives the
encoding.  An encoded word is the one accepted path that spells it; decoding
emits the labels of the arcs.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from ahocorasick import Automaton as Trie
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from armslot.llm.columns import documents, limit_batches
from armslot.llm.pieces import BYTE_LEVEL, TextTable, byte_characters, tokenizer_path

VOCABULARY = "byte_bpe_50k.json"
# Transitions remembered per Python worker.
TABLE_SIZE = 250_000


class MergeAutomaton:
    """Tokens as arcs between states built by merge gadgets."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.labels: dict[int, str] = {i: x for x, i in vocab.items()}
        self.ids = vocab
        self._longest = max(map(len, vocab), default=0)
        # Bounds the search for the longest arc that spells the next characters.
        self._prefixes = Trie()
        for label, i in vocab.items():
            self._prefixes.add_word(label, i)
        size = max(vocab.values(), default=-1) + 1
        # The gadget that made each token (-1: a byte) and the two it joins.
        self._made, self._parts = [-1] * size, [(-1, -1)] * size
        # The gadget in which the state after the first token lost its arc for the second.
        self._lost: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges):
            self._add_gadget(rank, vocab[a], vocab[b], vocab[a + b])
        self._table: dict[tuple[int, int], bool] = {}

    def _add_gadget(self, rank: int, a: int, b: int, joined: int) -> None:
        self._made[joined], self._parts[joined] = rank, (a, b)
        self._lost[a, b] = rank

    def _has_arc(self, before: int, token: int) -> bool:
        """Whether the state after ``before`` has an arc for ``token``.

        An arc made by a gadget exists where the arc of its first part did at
        that time; the state after a joined token is the one after its last
        part at that time.
        """
        made, lost, until = self._made, self._lost, len(self._lost)
        while lost.get((before, token), until) >= until:
            if made[before] > made[token]:
                until, before = made[before], self._parts[before][1]
            elif made[token] >= 0:
                # Up to and with this gadget: a token joined with itself.
                until, token = made[token] + 1, self._parts[token][0]
            else:
                return True
        return False

    def follows(self, before: int, token: int) -> bool:
        """The transition table, filled where it is first read."""
        found = self._table.get((before, token))
        if found is None:
            if len(self._table) >= TABLE_SIZE:
                self._table.clear()
            found = self._table[before, token] = self._has_arc(before, token)
        return found

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-split word, written in byte characters.

        Takes the longest arc that the state has and steps back where that
        leads nowhere.  Only one path is accepted up to any place, so a place
        that failed once is never tried again.
        """
        ids, end = self.ids, len(word)
        path: list[int] = []
        failed: set[int] = set()
        reach, longest = self._prefixes.longest_prefix, self._longest
        start, stop = 0, reach(word)
        while start < end:
            while stop > start:
                token = ids.get(word[start:stop])
                if token is not None and stop not in failed and (not path or self.follows(path[-1], token)):
                    break
                stop -= 1
            if stop > start:
                path.append(token)
                start = stop
                stop = start + reach(word[start : start + longest])
            else:
                failed.add(start)
                stop = start - 1
                start -= len(self.labels[path.pop()])
        return path


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


class ByteBpe:
    """Encoder and decoder for one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        merges = [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in described["model"]["merges"]]
        self._automaton = MergeAutomaton(described["model"]["vocab"], merges)
        special = {x["content"]: x["id"] for x in described["added_tokens"]}
        to_byte = byte_characters()
        self._bytes = {i: bytes(to_byte[c] for c in label) for i, label in self._automaton.labels.items()}
        self._bytes |= {i: content.encode() for content, i in special.items()}
        alone = {content: _packed([i]) for content, i in special.items()}
        self._table = TextTable(
            Tokenizer.from_file(path), BYTE_LEVEL, lambda x: _packed(self._automaton.encode(x)), alone
        )

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(self._table.values(text)), "<i4")

    def decode(self, ids: np.ndarray | None) -> str:
        """The text that the ids spell; broken UTF-8 becomes replacement characters."""
        spelled = [] if ids is None else map(self._bytes.__getitem__, ids.tolist())
        return b"".join(spelled).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode(text: Column, path: str) -> Column:
    """Token ids of a text as an array; a null text gives an empty one."""

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(path)
        for texts in batches:
            yield pd.Series([np.array(codec.encode(x), np.int32) for x in texts], dtype=object)

    return encoded(text)


def decode(ids: Column, path: str) -> Column:
    """The text of an array of token ids; null gives an empty text."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(path)
        for arrays in batches:
            yield pd.Series([codec.decode(x) for x in arrays], dtype=object)

    return decoded(ids)


def encode_and_decode(text: Column, path: str) -> Column:
    """Token ids of a text and the text decoded from them, as a struct.

    One Python worker does both, so a task holds the vocabulary's tables once.
    """

    @F.pandas_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(path)
        for texts in batches:
            ids = [np.array(codec.encode(x), np.int32) for x in texts]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(codec.decode, ids), dtype=object)})

    return both(text)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and of the text decoded from them.

    One row for each row of ``docs``, repeated ids included.
    """
    limit_batches(docs.sparkSession)
    both = docs.select("doc_id", encode_and_decode(F.col("text"), path).alias("both"))
    both = both.select("doc_id", "both.ids", "both.decoded")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests that
    show the ids and the round trip."""
    return encode_documents(documents(spark, data_dir), tokenizer_path(VOCABULARY))
