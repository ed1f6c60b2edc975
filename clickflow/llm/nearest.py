"""Exact top-k search by inner product with vector-approximation files.

Each block of vectors is also kept as small cells, a few bits for each component.
A query first scans the cells, which bound every inner product from above, and
then reads exact vectors from the highest bound down. It stops once the k-th best
product found is above all bounds that are left, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 5
VECTORS_PER_BLOCK = 8192  # equal blocks of both kinds send the fewest rows
QUERIES_PER_BLOCK = 8192
READ = 32  # exact vectors read at a time
MOST = (1 << 63) - 1
FOUND = "query_id bigint, vec_id bigint, score bigint"


class ApproximationFile:
    """Vectors (integers) with the cell of each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        rough = self.vectors.astype(np.float64)
        self.largest = np.abs(rough).max(axis=0)
        self.low = rough.min(axis=0)
        self.width = np.maximum((rough.max(axis=0) - self.low) / (1 << CELL_BITS), 1e-9)
        cells = np.minimum((rough - self.low) // self.width, (1 << CELL_BITS) - 1)
        self.cells = cells.astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bound of the inner product of each query with each vector, from the cells alone."""
        queries = queries.astype(np.float64)
        steps = queries * self.width
        # Sums in doubles are a little off, so a little is added before they rule anything out.
        highest = queries @ self.low + np.maximum(steps, 0).sum(axis=1) + 1e-9 * (np.abs(queries) @ self.largest + 1)
        return steps @ self.cells.T.astype(np.float64) + highest[:, None]

    def products(self, some: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products, in integers of any size where 64 bits might not hold them."""
        if np.abs(query.astype(np.float64)) @ self.largest < MOST / 2:
            return self.vectors[some] @ query
        return np.clip(self.vectors[some].astype(object) @ query.astype(object), -MOST - 1, MOST)

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, vec_id) but for the query's own, ties to the smaller id."""
        order, best, at = np.argsort(-bounds, kind="stable"), [], 0
        while at < len(order) and (len(best) < k or bounds[order[at]] >= best[-1][0]):
            some = order[at : at + READ]
            new = [(int(s), int(i)) for s, i in zip(self.products(some, query), self.ids[some]) if i != query_id]
            best = sorted(best + new, key=lambda x: (-x[0], x[1]))[:k]
            at += READ
        return best


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component x of ``embedding`` as floor(scale * x).

    Null vectors and vectors with a null or non-finite component are left out,
    and so are rows without an id.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.col("vec_id").isNotNull() & F.coalesce(F.forall("embedding", finite), F.lit(False))
    return vectors.where(usable).select("vec_id", whole.alias("vector"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row of ``vectors`` (vec_id, vector), its ``k`` highest inner products with other rows.

    Queries and vectors meet block by block, and each pair of blocks returns at
    most ``k`` rows for each query. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id. Repeated rows count once. A query only
    meets vectors of its own length, and empty vectors take no part. Products beyond
    64 bits count as the largest or smallest number of 64 bits. An empty table gives
    no rows.
    """
    vectors = vectors.select("vec_id", "vector", F.size("vector").alias("length")).where("length > 0").distinct()
    queries = vectors.where(is_query)
    n, n_queries = vectors.count(), queries.count()
    blocks, query_blocks = (math.ceil(max(1, x) / y) for x, y in ((n, VECTORS_PER_BLOCK), (n_queries, QUERIES_PER_BLOCK)))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own)
        return rows.select("*", block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    def matrix(rows: pa.Table) -> np.ndarray:
        return np.array(rows["vector"].combine_chunks().flatten()).reshape(rows.num_rows, -1)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            file, wanted = ApproximationFile(held["vec_id"].to_numpy(), matrix(held)), matrix(asked)
            for at in range(0, len(wanted), 128):
                some = wanted[at : at + 128]
                ids = asked["vec_id"][at : at + 128].to_pylist()
                for query_id, query, bounds in zip(ids, some, file.bounds(some)):
                    found += [(query_id, i, score) for score, i in file.search(query_id, query, bounds, k)]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    keys = ("length", "block", "query_block")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        dealt(queries, "query_block", query_blocks, "block", blocks)
        .groupBy(*keys)
        .cogroup(dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys))
        .applyInArrow(search, FOUND)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
