"""Purchase propensity: learn from past sessions, score recent ones.

A session's early steps are its first ``k`` steps. Sessions that are shorter
or purchase within them take no part, so the features say nothing of how the
session went on; the label is whether it reached ``purchase`` later. Features
are position-tagged step tokens (``1:landing``, ``2:checkout``, ...), counted by ``CountVectorizer``; a logistic regression is
fitted with Spark ML on sessions that start before a cutoff and scores the
sessions from the cutoff on. Training and scoring are distributed; only the
model coefficients live on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators import sessions


def session_features(events: DataFrame, k: int = 2, target: str = "purchase", step_key: str = "step") -> DataFrame:
    """Early-step tokens, label and start time per session with steps.

    The first ``k`` step rows of each fragment are kept by rank, which Spark
    applies before the shuffle too, so a session with very many steps sends few
    of them. The label says whether ``target`` occurs in the kept fragment.
    """
    rows = sessions.fragment_steps(events, step_key)
    is_target = F.coalesce(F.col("string_value") == F.lit(target), F.lit(False))
    rank = F.row_number().over(Window.partitionBy("_frag").orderBy(*sessions.step_order()))
    first = (
        rows.withColumn("_i", rank)
        .where(F.col("_i") <= k)
        .groupBy("_frag")
        .agg(
            F.array_sort(F.collect_list(F.struct(F.col("_i").alias("i"), F.col("string_value").alias("v")))).alias("_early"),
            F.max(is_target).alias("_bought"),
        )
        .where((F.size("_early") == k) & ~F.col("_bought"))
        .join(sessions.kept_fragments(events), "_frag", "left_semi")
    )
    per_session = first.join(rows.groupBy("_frag").agg(F.max(is_target).cast("double").alias("label")), "_frag")
    early_steps = F.transform("_early", lambda x: x["v"])
    tokens = F.transform(
        "_early", lambda x: F.concat(x["i"].cast("string"), F.lit(":"), F.coalesce(x["v"], F.lit("<null>")))
    )
    starts = sessions.first_events(events).select("session_id", F.col("_t0").alias("first_ms"))
    return (
        per_session.where(F.col("_frag.session_id").isNotNull())
        .select(
            F.col("_frag.session_id").alias("session_id"),
            F.col("_frag.week").alias("week"),
            F.col("_frag.year").alias("year"),
            early_steps.alias("early_steps"),
            tokens.alias("tokens"),
            "label",
        )
        .join(starts, "session_id")
    )


def fit_propensity(train: DataFrame, max_iter: int = 50, reg: float = 0.01) -> PipelineModel:
    """Fit the token counter and logistic regression on labelled sessions."""
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="tokens", outputCol="features", minDF=1.0, vocabSize=2**31 - 1),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
        ]
    )
    return pipeline.fit(train)


def score_sessions(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Purchase probability of each session under ``model``."""
    scored = model.transform(sessions)
    return scored.select(
        "session_id",
        "week",
        "year",
        "early_steps",
        vector_to_array("probability")[1].alias("purchase_probability"),
        (F.col("label") > 0).alias("purchased"),
    )


def purchase_propensity(features: DataFrame, score_from: dt.date | None = None, holdout_days: int = 14) -> DataFrame:
    """Train on sessions starting before ``score_from`` and score the rest.

    ``score_from`` defaults to ``holdout_days`` before the last session
    start (found by one small aggregate).
    """
    if score_from is None:
        last = features.agg(F.max("first_ms")).first()[0]
        if last is None:
            raise ValueError("no sessions with steps to learn from")
        score_from = (dt.datetime.fromtimestamp(last / 1000, dt.timezone.utc) - dt.timedelta(days=holdout_days)).date()
    cutoff_ms = int(dt.datetime.combine(score_from, dt.time(), dt.timezone.utc).timestamp() * 1000)
    past = features.where(F.col("first_ms") < F.lit(cutoff_ms))
    recent = features.where(F.col("first_ms") >= F.lit(cutoff_ms))
    model = fit_propensity(past)
    return score_sessions(model, recent)
