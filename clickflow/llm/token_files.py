"""Token ids in compressed files, by a static range asymmetric numeral system.

A file row holds the documents of one bucket of neighbouring ids: a table of
token frequencies, and blocks of ids that are encoded with it. In a block, id
``i`` belongs to lane ``i % LANES``; the lanes are coded side by side and share
one list of output words. Every ``SEGMENT_STEPS`` ids of a lane, a checkpoint
keeps the lanes' states and the place in that list, and each segment has a
checksum, so that segments decode in parallel and damage is found.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickflow.llm.order import DOCS_PER_BUCKET, settled, with_totals_before
from clickflow.llm.tokens import WORDS_BETWEEN_PARTITIONS, word_ids

LANES = 1024
SEGMENT_STEPS = 128
BLOCK_IDS = 1 << 19
BUCKET_BYTES = 1 << 27  # of ids before they are compressed; a longer document has a bucket of its own
SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)  # states stay in [2**31, 2**63)
WORD_BITS = np.uint64(32)

BLOCK = "struct<n_ids: bigint, states: binary, places: binary, checksums: binary, words: binary>"
FILE_SCHEMA = (
    "bucket bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,"
    f" symbols binary, frequencies binary, blocks array<{BLOCK}>"
)


class FrequencyTable:
    """Shares of ``2**SCALE_BITS`` for the ids that occur, at least one each."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols, self.frequencies = symbols, frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def of(cls, ids: np.ndarray) -> tuple[FrequencyTable, np.ndarray]:
        """The table of ``ids``, and the place of each id in it."""
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts, places = counts[symbols], (np.cumsum(counts > 0) - 1)[ids]
        spare = (1 << SCALE_BITS) - len(symbols)
        if spare < 0:
            raise ValueError(f"more than {1 << SCALE_BITS} different ids")
        frequencies = 1 + counts * spare // max(len(ids), 1)
        if len(symbols):
            frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
        return cls(symbols, frequencies), places


def encode_block(places: np.ndarray, table: FrequencyTable) -> dict:
    """Encode ids, given as their places in ``table``."""
    steps = -(-len(places) // LANES)
    grid = np.zeros(steps * LANES, np.int64)
    grid[: len(places)] = places
    grid = grid.reshape(steps, LANES)
    state, words, states = np.full(LANES, LOWEST), [], []
    for step in range(steps - 1, -1, -1):
        frequency = table.frequencies[grid[step]]
        full = state >= frequency << np.uint64(63 - SCALE_BITS)
        words.append(state[full].astype(np.uint32))
        state[full] >>= WORD_BITS
        whole, rest = np.divmod(state, frequency)
        state = (whole << np.uint64(SCALE_BITS)) + rest + table.starts[grid[step]]
        if step % SEGMENT_STEPS == 0:
            states.append(state.copy())
    words.reverse()
    before = np.cumsum([0, *map(len, words)])[:-1:SEGMENT_STEPS]
    ids = table.symbols[places].astype("<u4")
    size = LANES * SEGMENT_STEPS
    return {
        "n_ids": len(places),
        "states": np.concatenate(states[::-1]).astype("<u8").tobytes(),
        "places": before.astype("<i8").tobytes(),
        "checksums": np.array([zlib.crc32(ids[i : i + size]) for i in range(0, len(ids), size)], "<u4").tobytes(),
        "words": np.concatenate(words).astype("<u4").tobytes(),
    }


def decode_segment(block: dict, table: FrequencyTable, lookup: np.ndarray, segment: int) -> np.ndarray:
    """The ids of one segment of a block. Raises ValueError if they fail the checksum."""
    size = LANES * SEGMENT_STEPS
    n = min(size, block["n_ids"] - segment * size)
    state = np.frombuffer(block["states"], "<u8", LANES, segment * LANES * 8).astype(np.uint64)
    words = np.frombuffer(block["words"], "<u4")
    at = int(np.frombuffer(block["places"], "<i8")[segment])
    out = np.empty((-(-n // LANES), LANES), np.int64)
    for row in out:
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        row[:] = lookup[slot]
        state = table.frequencies[row] * (state >> np.uint64(SCALE_BITS)) + slot - table.starts[row]
        low = np.flatnonzero(state < LOWEST)
        state[low] = state[low] << WORD_BITS | words[at : at + len(low)]
        at += len(low)
    ids = table.symbols[out.ravel()[:n]].astype("<u4")
    if zlib.crc32(ids) != np.frombuffer(block["checksums"], "<u4")[segment]:
        raise ValueError(f"segment {segment} is damaged")
    return ids


def encode_bucket(bucket: int, doc_ids: list, ids: list[bytes]) -> dict:
    """One file row from documents in order, each given as little-endian 32-bit ids."""
    lengths = np.array([len(x) // 4 for x in ids], np.int64)
    table, places = FrequencyTable.of(np.frombuffer(b"".join(ids), "<u4"))
    return {
        "bucket": bucket,
        "n_tokens": len(places),
        "doc_ids": doc_ids,
        "lengths": lengths.tolist(),
        "symbols": table.symbols.astype("<u4").tobytes(),
        "frequencies": table.frequencies.astype("<u4").tobytes(),
        "blocks": [encode_block(places[i : i + BLOCK_IDS], table) for i in range(0, len(places), BLOCK_IDS)],
    }


def decode_bucket(row: dict) -> np.ndarray:
    """All ids of one file row."""
    table = FrequencyTable(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["frequencies"], "<u4"))
    lookup = np.repeat(np.arange(len(table.symbols)), table.frequencies.astype(np.int64))
    parts = [
        decode_segment(block, table, lookup, i)
        for block in row["blocks"]
        for i in range(len(block["checksums"]) // 4)
    ]
    return np.concatenate(parts) if parts else np.empty(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) with a tokenizer file and write them in ascending order of ids.

    ``end_id`` is appended to each document, so a null or empty text has that id
    alone. Rows that share an id are kept, ordered by text; an empty table gives
    files without rows.
    """
    arrow = to_arrow_schema(StructType.fromDDL(FILE_SCHEMA))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = TaskContext.get().partitionId() << 32
        doc_ids, ids, size = [], [], 0
        with word_ids(tokenizer).kept_for_partition(WORDS_BETWEEN_PARTITIONS) as words:
            for doc_id, text in ((d, t) for batch in batches for d, t in zip(batch["doc_id"], batch["text"])):
                doc_ids.append(doc_id.as_py())
                ids.append(words.encode(text.as_py()) + end)
                size += len(ids[-1])
                if len(ids) == DOCS_PER_BUCKET or size >= BUCKET_BYTES:
                    yield pa.RecordBatch.from_pylist([encode_bucket(bucket, doc_ids, ids)], arrow)
                    doc_ids, ids, size, bucket = [], [], 0, bucket + 1
        if ids:
            yield pa.RecordBatch.from_pylist([encode_bucket(bucket, doc_ids, ids)], arrow)

    # The start of the text parts rows that share an id or have none.
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id", F.substring("text", 1, 64))
    rows.sortWithinPartitions("doc_id", "text").mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, ``start`` (ids of all documents before it) and ``ids`` (little-endian, 32 bits each)."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, ends = decode_bucket(row), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "bucket": pa.array([row["bucket"]] * len(ends), pa.int64()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "inside": pa.array(starts, pa.int64()),
                        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    }
                )

    before = with_totals_before(files.select("bucket", "n_tokens"), "n_tokens", "before").select("bucket", "before")
    before = settled(before, "token-starts")  # few rows; while Spark can broadcast them, the ids need no shuffle
    return (
        files.mapInArrow(decode, "bucket bigint, doc_id bigint, inside bigint, ids binary")
        .join(before, "bucket")
        .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "ids")
    )
