"""Token ids in fixed-width packed files.

Every id takes the fewest bits that hold the vocabulary, so the place of any id
follows from its number.  A file is

* a header: magic, bits of an id, ids in a block;
* blocks of ``BLOCK`` ids each, packed low bit first and padded to whole bytes;
* the offsets of the blocks and the number of ids, little-endian 64-bit integers.

Readers fetch only the blocks that they need and unpack them with numpy.  Files
hold consecutive ranges of documents in ascending id order; an index table
beside them gives each document's file, first id and number of ids.
"""

from __future__ import annotations

import posixpath
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import BinaryIO
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from armslot.llm.columns import documents, limit_batches
from armslot.llm.pieces import BYTE_LEVEL, TextTable, tokenizer_path
from armslot.session import job_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
MAGIC = b"PKID"
HEADER = struct.Struct("<4sII")
BLOCK = 1 << 16
READ_AT_ONCE = 1 << 20  # ids passed on in one batch, or those of one document


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits, packed low bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(spread, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data, as 32-bit unsigned integers."""
    if bits == 16:
        return np.frombuffer(data, "<u2", count).astype("<u4")
    spread = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(-1, bits)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :bits] = spread
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class PackedWriter:
    """Writes ids to an open file, holding at most one block in memory."""

    def __init__(self, out: BinaryIO, bits: int):
        self._out, self._bits, self.n_ids = out, bits, 0
        self._at, self._offsets = HEADER.size, []
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        out.write(HEADER.pack(MAGIC, bits, BLOCK))

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        self.n_ids += len(ids)
        if self._n_waiting >= BLOCK:
            ids = np.concatenate(self._waiting)
            full = len(ids) - len(ids) % BLOCK
            for start in range(0, full, BLOCK):
                self._write(ids[start : start + BLOCK])
            self._waiting, self._n_waiting = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray) -> None:
        self._offsets.append(self._at)
        self._at += self._out.write(pack(ids, self._bits))

    def finish(self) -> None:
        if self._n_waiting:
            self._write(np.concatenate(self._waiting))
        self._out.write(np.array([*self._offsets, self.n_ids], "<i8").tobytes())


class PackedReader:
    """Random access to the ids of one packed file."""

    def __init__(self, source):
        self._source = source
        magic, self._bits, self._block = HEADER.unpack(source.read_at(HEADER.size, 0))
        if magic != MAGIC:
            raise ValueError("not a packed id file")
        self.n_ids = int.from_bytes(source.read_at(8, source.size() - 8), "little")
        n_blocks = -(-self.n_ids // self._block)
        self._offsets = np.frombuffer(source.read_at(8 * n_blocks, source.size() - 8 * n_blocks - 8), "<i8")
        self._last: tuple[int, np.ndarray] = (-1, np.empty(0, "<u4"))

    def _unpacked(self, block: int) -> np.ndarray:
        if self._last[0] != block:
            count = min(self._block, self.n_ids - block * self._block)
            data = self._source.read_at(-(-count * self._bits // 8), int(self._offsets[block]))
            self._last = block, unpack(data, self._bits, count)
        return self._last[1]

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start``."""
        parts = []
        while count > 0:
            block, skip = divmod(start, self._block)
            part = self._unpacked(block)[skip : skip + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return np.concatenate(parts) if parts else np.empty(0, "<u4")


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder as Spark names it.

    Spark writes S3 addresses as ``s3a://``, PyArrow as ``s3://``.
    """
    uri = re.sub("^s3[an]://", "s3://", uri)
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[TextTable, int]:
    tokenizer = Tokenizer.from_file(path)
    merge = tokenizer.model.tokenize
    special = {x.content: struct.pack("<I", i) for i, x in tokenizer.get_added_tokens_decoder().items()}

    def merged(piece: str) -> bytes:
        ids = [x.id for x in merge(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    return TextTable(tokenizer, BYTE_LEVEL, merged, special), max(1, (tokenizer.get_vocab_size() - 1).bit_length())


def _range_bounds(docs: DataFrame, n_ranges: int) -> np.ndarray:
    """Ids that cut ``docs`` into about equal ranges, found from doc_id alone."""
    shares = [i / n_ranges for i in range(1, n_ranges)]
    if not shares:
        return np.empty(0, np.int64)
    cuts = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), shares, 20 * n_ranges)).first()[0]
    return np.unique(np.array(cuts or [], np.int64))


def write_packed(docs: DataFrame, path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts below ``folder`` and return the index table.

    ``docs`` has doc_id and text; null texts count as empty, rows of one id stay
    side by side and null ids come first.  The index has doc_id, file, first
    (place in the file), n_tokens and start (ids of all documents before it).

    Texts are encoded once, and their packed ids go straight to the range of
    documents that they belong to.  Each task writes one file under a new name,
    and the index names only those of tasks that succeeded, so lost executors
    and repeated attempts leave no wrong data.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(docs, n_ranges)
    file_folder, bits = posixpath.join(folder, "files"), _encoder(path)[1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _encoder(path)[0]
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = (np.frombuffer(b"".join(pieces.values(x.as_py())) + end, "<u4") for x in batch["text"])
            counts, data = zip(*((len(x), pack(x, bits)) for x in rows)) if batch.num_rows else ((), ())
            doc_id = batch["doc_id"]
            # Null ids belong to the first range.
            ranges = np.searchsorted(bounds, doc_id.fill_null(np.iinfo(np.int64).min).to_numpy())
            columns = [pa.array(ranges, pa.int32()), doc_id, pa.array(counts, pa.int64()), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["range", "doc_id", "n_tokens", "data"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(file_folder)
        first = next((x for x in batches if x.num_rows), None)
        if first is None:
            return
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        with system.open_output_stream(posixpath.join(root, name)) as out:
            writer = PackedWriter(out, bits)
            for batch in chain([first], batches):
                counts, before = batch["n_tokens"].to_numpy(), writer.n_ids
                for data, count in zip(batch["data"], counts):
                    writer.add(unpack(data.as_py(), bits, count))
                columns = {
                    "doc_id": batch["doc_id"],
                    "file": [name] * batch.num_rows,
                    "first": before + np.cumsum(counts) - counts,
                    "n_tokens": counts,
                }
                yield pa.RecordBatch.from_pydict(columns)
            writer.finish()

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    encoded = texts.mapInArrow(encode, "range int, doc_id long, n_tokens long, data binary")
    ordered = encoded.repartitionById(n_ranges, "range").sortWithinPartitions("doc_id", "n_tokens", "data")
    written = ordered.select("doc_id", "n_tokens", "data").mapInArrow(
        write, "doc_id long, file string, first long, n_tokens long"
    )
    written.write.parquet(posixpath.join(folder, "written"))
    index = spark.read.parquet(posixpath.join(folder, "written"))

    # One row for each file: its place among all follows from the first document.
    files = index.groupBy("file").agg(
        F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id", "first")).alias("at"),
        F.max(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("to"),
        F.sum("n_tokens").alias("n_ids"),
    )
    before = Window.orderBy("at", "to", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    return index.join(starts, "file").select(
        "doc_id", "file", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start")
    )


def _stored(
    batches: Iterator[pa.RecordBatch], file_folder: str
) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
    """Batches of an index, each with its documents' ids read one at a time."""
    system, root = _file_system(file_folder)
    name, reader = "", None

    def documents_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        nonlocal name, reader
        for file, first, count in zip(*(batch[c].to_pylist() for c in ("file", "first", "n_tokens"))):
            if file != name:
                name, reader = file, PackedReader(system.open_input_file(posixpath.join(root, file)))
            yield reader.ids(first, count)

    for batch in batches:
        yield batch, documents_of(batch)


def read_packed(index: DataFrame, folder: str) -> DataFrame:
    """The documents of an index with their ids (array<int>) read from the files."""
    file_folder = posixpath.join(folder, "files")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, documents_ids in _stored(batches, file_folder):
            start, waiting, n_waiting = 0, [], 0
            for stop, ids in enumerate(documents_ids, 1):
                waiting.append(ids.astype("<i4"))
                n_waiting += len(ids)
                if n_waiting >= READ_AT_ONCE or stop == batch.num_rows:
                    part = batch.slice(start, stop - start)
                    columns = [*part.columns, pa.array(waiting, pa.list_(pa.int32()))]
                    yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "ids"])
                    start, waiting, n_waiting = stop, [], 0

    schema = "doc_id long, file string, first long, n_tokens long, start long, ids array<int>"
    columns = ["doc_id", "file", "first", "n_tokens", "start"]
    return index.select(*columns).sortWithinPartitions("file", "first").mapInArrow(read, schema)


def stored_checksums(index: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of an index's documents: the unsigned
    crc32 of their ids, read from the files, as little-endian 32-bit integers.

    The ids stay in the task that reads them, one document at a time.
    """
    file_folder = posixpath.join(folder, "files")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, documents_ids in _stored(batches, file_folder):
            sums = pa.array([crc32(ids.tobytes()) for ids in documents_ids], pa.int64())
            names = ["doc_id", "start", "n_tokens"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), sums], names=[*names, "ids_crc32"])

    placed = index.select("doc_id", "start", "n_tokens", "file", "first").sortWithinPartitions("file", "first")
    return placed.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_packed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, number of ids and checksum, read back from the
    packed files that it was written to."""
    folder = job_dir(spark, "packed_ids")
    index = write_packed(documents(spark, data_dir), tokenizer_path(VOCABULARY), folder)
    return stored_checksums(index, folder)
