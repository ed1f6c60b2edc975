"""Exact similarity join of documents on their word shingles, by vertical partitioning.

Two documents link when their sets of shingles have a Jaccard similarity of at
least a threshold. The order of all shingles is cut into fragments:

1. Each fragment counts in how many documents its shingles occur. What a document
   shares with others, summed over the fragments, rules out most documents.
2. The rest keep their shared shingles from rare to common. Similar documents have
   one of their first shingles in common, and its places bound how much they can
   share. Documents that meet in such a shingle are compared with the most typical
   one there, and only then with those that aren't linked yet, so a large group of
   copies is never spelled out as pairs. There, a document only meets those of a size
   that the place of the shingle still allows in both, so pages that have a template
   in common, but too little else, don't meet at all.
3. Overlaps of the pairs are counted in each fragment alone and summed per pair.

Shingles are compared by 48-bit hashes: two different ones of a pair of documents
with 500 shingles each are taken for the same once in a billion pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.graph import connected_components
from clickflow.llm.memory import release_memory, releasing
from clickflow.llm.order import settled
from clickflow.llm.text_hashes import shingle_set

HASH_BYTES = 6
DIGEST_BYTES = 16
SHINGLES_PER_ROW_GROUP = 1_000_000
OVERLAP_FRAGMENTS = 8
TEXT_PER_FRAGMENT = 64 << 20  # bytes of text for each fragment, so that these don't grow with the corpus
SIZE_STEP = 1.1  # sets whose sizes differ by less than this factor are looked up together
STATS = -1  # the fragment of rows that describe whole documents

FRAGMENTS = "fragment int, spread int, doc_ids binary, sizes binary, payload binary"
BLOCKS = "block int, doc_ids binary, sizes binary, payload binary, counts binary"
SETS = "doc_id bigint, n_shingles bigint, digest binary, hashes array<bigint>, common double"


def _packed(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return wide.view("<u8").ravel()


def _fragmented(docs: DataFrame, fragments: int) -> DataFrame:
    """The shingles of all documents by fragment, many documents to a row, and a description of each document.

    Of equal sets that come close together, only one sends its shingles.
    """

    def rows(doc_ids: list, sets: list[np.ndarray], digests: list[bytes]) -> Iterator[tuple]:
        ids, sizes = np.array(doc_ids, np.int64), np.array([len(s) for s in sets])
        yield STATS, int(ids[0] % fragments), ids.tobytes(), sizes.astype("<u4").tobytes(), b"".join(digests)
        _, firsts = np.unique(np.array(digests, f"V{DIGEST_BYTES}"), return_index=True)
        hashes = np.concatenate([sets[i] for i in firsts]) >> np.uint64(16)
        owner = np.repeat(firsts, sizes[firsts])
        fragment = ((hashes >> np.uint64(24)) * np.uint64(fragments) >> np.uint64(24)).astype(np.int64)
        order = np.argsort(fragment, kind="stable")
        hashes, owner = hashes[order], owner[order]
        cuts = np.searchsorted(fragment[order], np.arange(fragments + 1))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                heads = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
                counts = np.diff(heads, append=b - a).astype("<u4")
                yield k, 0, ids[owner[a:b][heads]].tobytes(), counts.tobytes(), _packed(hashes[a:b])

    def batch(found: Iterator[tuple]) -> pa.RecordBatch:
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        columns = [pa.array(c, t) for c, t in zip(zip(*found), kinds)]
        return pa.RecordBatch.from_arrays(columns, ["fragment", "spread", "doc_ids", "sizes", "payload"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, sets, digests, size = [], [], [], 0
        for texts in batches:
            for doc_id, text in zip(texts["doc_id"], texts["text"]):
                found = shingle_set(text.as_py())
                doc_ids.append(doc_id.as_py())
                sets.append(found)
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=DIGEST_BYTES).digest())
                size += len(found)
                if size >= SHINGLES_PER_ROW_GROUP:
                    yield batch(rows(doc_ids, sets, digests))
                    doc_ids, sets, digests, size = [], [], [], 0
        if doc_ids:
            yield batch(rows(doc_ids, sets, digests))
        doc_ids, sets, digests = [], [], []
        release_memory()

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(extract, FRAGMENTS)


def _joined(rows: pa.Table, name: str) -> bytes:
    return b"".join(rows[name].to_pylist())


def _block(ids: np.ndarray, blocks: int) -> np.ndarray:
    """Which block a document belongs to; ids at even distances are spread too."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)


def _digests(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"V{DIGEST_BYTES}")


def _shared(blocks: int):
    """What documents share with others in one fragment, many documents to a row.

    Each shared hash comes with the number of documents that have it. The rows
    that describe whole documents pass through, without counts.
    """

    @releasing
    def shared(key: tuple, rows: pa.Table) -> pa.Table:
        ids, sizes = np.frombuffer(_joined(rows, "doc_ids"), np.int64), np.frombuffer(_joined(rows, "sizes"), "<u4")
        payload = _joined(rows, "payload")
        found = []
        if key[0].as_py() == STATS:
            block, digests = _block(ids, blocks), _digests(payload)
            for k in np.unique(block):
                own = block == k
                found.append((k, ids[own].tobytes(), sizes[own].tobytes(), digests[own].tobytes(), None))
        else:
            hashes, owner = _unpacked(payload), np.repeat(ids, sizes)
            _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            counts = counts[which].astype("<u4")
            order = np.flatnonzero(counts > 1)
            order = order[np.lexsort((owner[order], _block(owner[order], blocks)))]
            hashes, owner, counts = hashes[order], owner[order], counts[order]
            cuts = np.searchsorted(_block(owner, blocks), np.arange(blocks + 1))
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    own, sizes = np.unique(owner[a:b], return_counts=True)
                    numbers = sizes.astype("<u4").tobytes()
                    found.append((k, own.tobytes(), numbers, _packed(hashes[a:b]), counts[a:b].tobytes()))
        kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
        columns = zip(*found) if found else [()] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["block", "doc_ids", "sizes", "payload", "counts"])

    return shared


def _sets(percent: int):
    """The documents of one block, with what they share from rare to common if it is enough to link."""

    @releasing
    def sets(key: tuple, rows: pa.Table) -> pa.Table:
        whole = rows.filter(pc.is_null(rows["counts"]))
        parts = rows.filter(pc.is_valid(rows["counts"]))
        ids, firsts = np.unique(np.frombuffer(_joined(whole, "doc_ids"), np.int64), return_index=True)
        n = np.frombuffer(_joined(whole, "sizes"), "<u4")[firsts].astype(np.int64)
        digests = _digests(_joined(whole, "payload"))[firsts]
        owner = np.repeat(
            np.searchsorted(ids, np.frombuffer(_joined(parts, "doc_ids"), np.int64)),
            np.frombuffer(_joined(parts, "sizes"), "<u4"),
        )
        hashes, counts = _unpacked(_joined(parts, "payload")), np.frombuffer(_joined(parts, "counts"), "<u4")
        order = np.lexsort((hashes, counts, owner))
        owner, hashes, counts = owner[order], hashes[order], counts[order]
        new = (np.diff(owner, prepend=-1) != 0) | (np.diff(hashes.astype(np.int64), prepend=-1) != 0)
        owner, hashes, counts = owner[new], hashes[new].astype(np.int64), counts[new]  # repeated rows count once
        cuts = np.searchsorted(owner, np.arange(len(ids) + 1))
        enough = (np.diff(cuts) * 100 >= n * percent) & (n > 0)
        common = np.bincount(owner, np.log(counts), len(ids)) / np.maximum(n, 1)
        kept = [hashes[a:b] if ok else None for a, b, ok in zip(cuts, cuts[1:], enough)]
        columns = [
            pa.array(ids),
            pa.array(n),
            pa.array([d.tobytes() for d in digests], pa.binary()),
            pa.array(kept, pa.list_(pa.int64())),
            pa.array(common),
        ]
        return pa.table(columns, ["doc_id", "n_shingles", "digest", "hashes", "common"])

    return sets


def _overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that link: partial overlaps of each fragment, summed per pair."""
    part = lambda h: F.shiftright(h, 45).cast("int")  # the top 3 of 48 bits
    inside = lambda k: F.filter("hashes", lambda h: part(h) == k)
    fragments = F.array(*[F.struct(F.lit(k).alias("part"), inside(k).alias("own")) for k in range(OVERLAP_FRAGMENTS)])
    pieces = sets.select("node", "n", F.inline(fragments)).where(F.size("own") > 0)
    side = lambda name: pieces.select(
        F.col("node").alias(name), "part", F.col("n").alias(f"n_{name}"), F.col("own").alias(f"own_{name}")
    )
    both = F.sum(F.size(F.array_intersect("own_a", "own_b")))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), ["b", "part"])
        .groupBy("a", "b", "n_a", "n_b")
        .agg(both.alias("both"))
        .where(F.col("both") * 100 >= percent * (F.col("n_a") + F.col("n_b") - F.col("both")))
        .select("a", "b")
    )


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether two sets can still link if ``place`` is where their first common shingle stands in each."""
    most = F.least(F.col(f"{x}.n") - F.col(f"{x}.place"), F.col(f"{y}.n") - F.col(f"{y}.place"))
    return most * 100 >= percent * (F.col(f"{x}.n") + F.col(f"{y}.n") - most)


def _meetings(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of different components that have a shingle in common and can still link.

    With ``rest`` shingles from the common one on, a document can link only if both
    sizes add up to at most ``rest * (100 + percent) / percent``. This gives the sizes
    that its partner may have. The larger document looks for smaller ones among its
    range of sizes and the smaller one for larger ones, so both ranges must agree
    before a pair is formed.
    """
    step = lambda size: F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")
    most = F.floor((F.col("n") - F.col("place")) * (100 + percent) / percent) - F.col("n")
    least = F.ceil(F.col("n") * percent / 100)

    def looking(low: Column, high: Column) -> DataFrame:
        found = rows.where(low <= high).withColumn("own", step(F.col("n")))
        return found.withColumn("other", F.explode(F.sequence(step(low), step(high))))

    larger, smaller = looking(least, F.least("n", most)), looking(F.col("n"), most)
    meet = F.expr(
        "x.hash = y.hash AND x.own = y.other AND x.other = y.own AND x.component != y.component"
        " AND (x.n > y.n OR x.n = y.n AND x.node > y.node)"
    )
    return _pairs(larger.alias("x").join(smaller.alias("y"), meet & _may_link("x", "y", percent)))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    ).distinct()


def jaccard_components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per document: doc_id, n_shingles (set size) and component_id, the smallest doc_id that links lead to.

    Documents link when ``100 * intersection >= percent * union`` for their sets
    of five-word shingles, with A-Z in lower case; a shorter text has its whole
    sequence as one. Null and empty texts link with nothing. Rows without an id
    are left out, repeated rows count as one document, and other columns are
    ignored. An empty table gives no rows.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / TEXT_PER_FRAGMENT))
    described = (
        _fragmented(docs, fragments)
        .groupBy("fragment", "spread")
        .applyInArrow(_shared(fragments), BLOCKS)
        .groupBy("block")
        .applyInArrow(_sets(percent), SETS)
    )
    described = settled(described, "shingle-sets")

    # Equal sets are one node, named by the smallest id.
    nodes = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    some = described.where("hashes IS NOT NULL").groupBy("digest")
    some = some.agg(F.first(F.struct(F.col("n_shingles").alias("n"), "hashes", "common")).alias("set"))
    sets = settled(some.join(nodes, "digest").select("node", "set.*"), "linkable-sets")

    alone = F.col("n") - F.size("hashes")  # shingles that no other document has come first
    first = F.greatest(F.lit(0), F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone).cast("int")
    prefix = sets.select("node", "n", "common", alone.alias("alone"), F.posexplode(F.slice("hashes", F.lit(1), first)))
    prefix = prefix.select("node", "n", "common", F.col("col").alias("hash"), (F.col("alone") + F.col("pos")).alias("place"))
    prefix = settled(prefix, "prefixes")

    typical = prefix.groupBy("hash").agg(F.max(F.struct("common", "node", "n", "place")).alias("y"))
    stars = prefix.alias("x").join(typical.select("hash", "y.*").alias("y"), F.expr("x.hash = y.hash AND x.node != y.node") & _may_link("x", "y", percent))
    links = settled(_overlaps(_pairs(stars), sets, percent), "links")

    found = connected_components(links)
    named = prefix.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = named.groupBy("hash").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    named = settled(named.join(mixed.select("hash"), "hash"), "unlinked")
    more = _overlaps(_meetings(named, percent), sets, percent)

    found = connected_components(links.unionByName(more))
    classes = nodes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return (
        described.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
