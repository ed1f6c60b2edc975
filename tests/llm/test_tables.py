"""Mixing and vector search against plain computations, and the pipeline as a whole."""

import math

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from clickflow.llm.mixing import _poisson_steps, mix_sources, repetition_rates
from clickflow.llm.nearest import integer_vectors, top_k


def test_mixture_meets_its_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.lit("xxxxxxxxx").alias("text"),
        F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 == 8, "small").alias("source"),
    )
    got = mix_sources(docs, {"big": 1.0, "small": 3.0})
    shares = {r.source: r["count"] / 6000 for r in got.groupBy("source").count().collect()}
    assert abs(shares["big"] - 0.25) < 0.03 and abs(shares["small"] - 0.75) < 0.08
    assert set(shares) == {"big", "small"}
    copies = [r["count"] for r in got.where("source = 'small'").groupBy("doc_id").count().collect()]
    rate = 0.75 * 6000 / 600
    assert abs(np.var([*copies, *[0] * (600 - len(copies))]) - rate) < 0.25 * rate  # as a Poisson distribution's
    assert math.isclose({r.source: r.rate for r in repetition_rates(docs, {"small": 1}).collect()}["small"], 10)
    assert mix_sources(docs).where("source IS NULL").count() > 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_copies_follow_the_distribution_at_any_rate(spark):
    rates = [0.3, 7.0, 390.0, 1000.0, 100_000.0]
    table = spark.createDataFrame([(str(r), r) for r in rates], "source string, rate double")
    for source, first, steps in _poisson_steps(table).collect():
        rate, log_p, total, plain = float(source), -float(source), 0.0, {}
        for k in range(first + len(steps)):
            log_p += math.log(rate / k) if k else 0
            total += math.exp(log_p)
            plain[k] = total
        assert np.allclose(steps, [plain[first + i] for i in range(len(steps))], atol=1e-9), source
        assert steps[0] < 1e-15 or first == 0
        assert abs(steps[-1] - 1) < 1e-11 and len(steps) < 30 * math.sqrt(rate) + 100


def test_small_source_of_a_large_corpus(spark):
    rows = [(1, "x" * 9, "small", "own"), (2, "y" * 3_999_999, "large", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    got = mix_sources(docs, {"small": 1.0, "large": 1.0})
    assert got.columns == docs.columns
    copies = got.where("doc_id = 1 AND copy = 'own'").count()
    assert abs(copies - 200_000) < 6 * math.sqrt(200_000)


def test_top_k_matches_brute_force(spark):
    random = np.random.default_rng(0)
    vectors = random.normal(size=(400, 8)).round(1)  # with ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [float("nan")] * 8), (1002, [None] * 8), (None, [1.0] * 8), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    got = {}
    for r in top_k(integer_vectors(table), F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 400, 50))
    for query, found in got.items():
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        assert [found[k] for k in range(1, 6)] == [(i, scores[i]) for i in best]
    assert top_k(integer_vectors(table.limit(0)), F.col("vec_id") % 50 == 0).count() == 0


def test_top_k_is_exact_for_large_numbers_and_keeps_lengths_apart(spark):
    big = 3_037_000_499  # its square is just below 2 ** 63
    rows = [(0, [big, 1]), (1, [big, 1]), (2, [big, 0]), (3, [big, 2]), (4, [1, 2, 3]), (5, [3, 2, 1]), (6, []), (7, [9])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(table, F.col("vec_id") % 4 == 0).collect()}
    assert got == {(0, 1): (3, big**2 + 2), (0, 2): (1, big**2 + 1), (0, 3): (2, big**2), (4, 1): (5, 10)}
    huge = spark.createDataFrame([(0, [1 << 62] * 2), (1, [1 << 62] * 2), (2, [-(1 << 62)] * 2)], table.schema)
    assert [(r.vec_id, r.score) for r in top_k(huge, F.col("vec_id") == 0).orderBy("rank").collect()] == [
        (1, (1 << 63) - 1),
        (2, -(1 << 63)),
    ]


def test_pipeline_keeps_columns_until_it_packs(spark, data_dir):
    folder = str(data_dir / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes, name
    assert corpus_pipeline.run(spark, folder).where("length > 2048").count() == 0
