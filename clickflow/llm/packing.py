"""Pack documents into token sequences of a fixed length, with little room left over.

Hierarchical best fit: groups of documents are packed on their own, each into
the fullest sequence that still has room. Sequences that are almost full are
done. The others go into the next round as if they were documents, in fewer and
fewer groups, until one group packs what is left.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.memory import releasing
from clickflow.llm.order import settled
from clickflow.llm.tokens import WORDS_BETWEEN_PARTITIONS, WordIds, word_ids

PIECES_PER_GROUP = 50_000
SEQUENCES = (
    "doc_id bigint, piece int, fill int, sequence_id bigint,"
    " members array<struct<doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"
)
PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """For each size in turn, the number of the fullest bin with room for it, or of a new bin."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins, chosen = 0, 0, []  # bit r of rooms: a bin has room r
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number, bins = capacity, bins, bins + 1
        if room > size:
            by_room[room - size].append(number)
            rooms |= 1 << (room - size)
        chosen.append(number)
    return chosen


def _merged(rows: pa.Table, chosen: np.ndarray, first_id: int) -> pa.Table:
    """One row for each bin of ``chosen``, with the members of its rows in turn."""
    order = np.argsort(chosen, kind="stable")
    firsts = np.flatnonzero(np.diff(chosen[order], prepend=-1))
    rows = rows.take(order).combine_chunks()
    members = rows["members"].combine_chunks()
    counts = pc.list_value_length(members).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.r_[0, np.cumsum(np.add.reduceat(counts, firsts))].astype(np.int32)
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(firsts),
            "piece": rows["piece"].take(firsts),
            "fill": pa.array(np.add.reduceat(rows["fill"].to_numpy(), firsts), pa.int32()),
            "sequence_id": pa.array(first_id + np.arange(len(firsts)), pa.int64()),
            "members": pa.ListArray.from_arrays(pa.array(ends), members.flatten()),
        }
    )


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The token ids of each text and ``end_id``, cut into pieces of ``capacity`` of which the first may be shorter."""
    end = np.array([end_id], "<u4").tobytes()
    fields = ("doc_id", "piece", "start", "length", "ids_crc32")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with word_ids(tokenizer).kept_for_partition(WORDS_BETWEEN_PARTITIONS) as words:
            for batch in batches:
                yield pieces_of(batch, words)

    def pieces_of(batch: pa.RecordBatch, words: WordIds) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = words.encode(text.as_py()) + end
            n = len(ids) // 4
            cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
            doc_id = doc_id.as_py()
            rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], fields) if rows else batch.slice(0, 0)

    kinds = "doc_id bigint, piece bigint, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, kinds)


def pack_pieces(pieces: DataFrame, capacity: int, slack: int, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Place ``pieces`` in sequences of at most ``capacity`` tokens.

    A sequence is done when at most ``slack`` tokens of room are left.
    """

    def pack(number: int):
        @releasing
        def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.drop_columns("group").sort_by([("fill", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
            chosen = np.array(best_fit(rows["fill"].to_pylist(), capacity))
            return _merged(rows, chosen, (number << 56) + (key[0].as_py() << 28))

        return pack_group

    member = F.struct("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32")
    waiting = pieces.select(
        "doc_id",
        F.col("piece").cast("int").alias("piece"),
        F.col("length").cast("int").alias("fill"),
        F.lit(0).cast("long").alias("sequence_id"),
        F.array(member).alias("members"),
    )
    waiting, done, number = settled(waiting, "pieces"), [], 0
    n = waiting.count()
    while True:
        groups = max(1, math.ceil(n / pieces_per_group))
        # By their places in the stored rows, since copies of a document share their ids.
        group = F.pmod(F.xxhash64(F.lit(number), F.monotonically_increasing_id()), F.lit(groups))
        packed = waiting.withColumn("group", group).groupBy("group").applyInArrow(pack(number), SEQUENCES)
        packed = settled(packed, "sequences")
        waiting = packed.where(F.col("fill") < capacity - slack)
        before, n, number = n, waiting.count(), number + 1
        if groups == 1 or n > 0.95 * before:  # all in one group, or hardly any two fit together
            return packed if not done else _union([*done, packed])
        done.append(packed.where(F.col("fill") >= capacity - slack))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def placed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece with its sequence and its place there."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            columns = dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), members.flatten().flatten()))
            of = pc.list_parent_indices(members)
            ends = np.cumsum(columns["length"].to_numpy())
            before = np.r_[0, np.cumsum(batch["fill"].to_numpy(), dtype=np.int64)][of.to_numpy()]
            columns["sequence_id"] = batch["sequence_id"].take(of)
            columns["offset"] = pa.array(ends - columns["length"].to_numpy() - before, pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    return sequences.select("sequence_id", "fill", "members").mapInArrow(unfold, PLACED)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, slack: int = 8
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into few sequences of ``capacity`` tokens.

    Returns per piece of a document: doc_id, piece, start, length, ids_crc32 (of
    its little-endian 32-bit ids), sequence_id and offset there. A null or empty
    text is packed as ``end_id`` alone; repeated rows are packed once each; an
    empty table gives no rows.
    """
    return placed_pieces(pack_pieces(token_pieces(docs, tokenizer, end_id, capacity), capacity, slack))
