"""Step paths: transitions, next-step probabilities, top paths and ordered funnels."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.rates import percentage
from clickflow.operators import sessions
from clickflow.operators.quality import adjacent_steps


def step_transitions(step_rows: DataFrame) -> DataFrame:
    """Moves between consecutive steps per week: occurrences and distinct sessions.

    Takes the long-form step rows of ``sessions.kept_step_rows``. NULL steps
    stay as their own value; the NULL session counts as one session.
    """
    return (
        adjacent_steps(step_rows)
        .groupBy("week", "from_step", "to_step")
        .agg(
            F.count(F.lit(1)).alias("transitions"),
            F.count_distinct(F.struct("session_id")).alias("sessions"),
        )
    )


def next_step_probabilities(step_rows: DataFrame) -> DataFrame:
    """Probability of each next step, or of leaving, given the current step.

    Takes the long-form step rows of ``sessions.kept_step_rows``. A move is
    an adjacent pair of non-NULL steps; a session's last step, if non-NULL,
    also moves to an exit (``to_step`` NULL, ``is_exit`` true).
    """
    moves = adjacent_steps(step_rows).where(F.col("from_step").isNotNull() & F.col("to_step").isNotNull())
    moves = moves.select("from_step", "to_step", F.lit(False).alias("is_exit"))
    exits = step_rows.where(F.col("is_last") & F.col("step").isNotNull()).select(
        F.col("step").alias("from_step"), F.lit(None).cast("string").alias("to_step"), F.lit(True).alias("is_exit")
    )
    counts = moves.unionByName(exits).groupBy("from_step", "to_step", "is_exit").agg(F.count(F.lit(1)).alias("moves"))
    w = Window.partitionBy("from_step")
    return counts.withColumn("probability", F.col("moves") / F.sum("moves").over(w))


def top_paths_by_week(sessions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most common complete step paths per week.

    Ties are broken by the path itself in ascending element-wise order
    (NULL first, a proper prefix first), so ranks are unique.
    """
    counts = (
        sessions.where(F.col("steps").isNotNull())
        .groupBy("week", F.col("steps").alias("path"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    w = Window.partitionBy("week").orderBy(F.col("sessions").desc(), F.col("path").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("week", "rank", "path", "sessions")
    )


def ordered_funnel_by_week(events: DataFrame, funnel: Sequence[str], step_key: str = "step") -> DataFrame:
    """Sessions reaching each funnel step after all earlier ones, in order, per week.

    A session reaches step k when its steps contain steps 1..k as a
    subsequence. Each hour of a kept fragment says how far a session gets
    within it, for every step that it may enter the hour with; following the
    hours of a week (168 at most) gives the session's depth. So no task orders
    more than one hour of a session. Every week of the session table gets a row
    for every funnel step, zeros included.
    """
    n = len(funnel)
    rows = sessions.fragment_steps(events, step_key).where(F.col("string_value").isin(*funnel))
    w = Window.partitionBy("_frag", "_hour").orderBy(*sessions.step_order())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for k, step in enumerate(funnel):
        levels = {}
        for behind in range(k + 1):  # steps reached before the hour
            hit = F.col("string_value") == F.lit(step)
            if k > behind:
                hit = hit & F.coalesce(F.lag(f"_l{behind}_{k - 1}").over(w), F.lit(False))
            levels[f"_l{behind}_{k}"] = F.max(hit).over(running)
        rows = rows.withColumns(levels)

    def depth_after(behind: int) -> Column:
        return sum((F.max(f"_l{behind}_{k}").cast("int") for k in range(behind, n)), F.lit(behind))

    hours = rows.groupBy("_frag", "_hour").agg(F.array(*[depth_after(i) for i in range(n)], F.lit(n)).alias("_to"))
    depth = (
        hours.groupBy("_frag")
        .agg(F.array_sort(F.collect_list(F.struct("_hour", "_to"))).alias("_hours"))
        .select("_frag", F.aggregate("_hours", F.lit(0), lambda at, hour: hour["_to"][at]).alias("_depth"))
    )
    per_session = sessions.kept_fragments(events).join(depth, "_frag", "left")
    per_week = per_session.groupBy(F.col("_frag.week").alias("week")).agg(
        *[F.count_if(F.coalesce("_depth", F.lit(0)) > i).cast("long").alias(f"_s{i}") for i in range(n)]
    )
    out = F.array(
        *[
            F.struct(
                F.lit(funnel[i]).alias("step"),
                F.lit(i + 1).alias("position"),
                F.col(f"_s{i}").alias("sessions"),
                (F.col(f"_s{i - 1}") if i > 0 else F.lit(None).cast("long")).alias("_prev"),
                F.col("_s0").alias("_first"),
            )
            for i in range(n)
        ]
    )
    return per_week.select("week", F.inline(out)).select(
        "week",
        "step",
        "position",
        "sessions",
        percentage("sessions", "_prev").alias("pct_of_previous"),
        percentage("sessions", "_first").alias("pct_of_first"),
    )


def cart_abandonment_by_week(sessions: DataFrame, checkout: str = "checkout", purchase: str = "purchase") -> DataFrame:
    """Sessions that reached checkout but never purchase, per week."""
    return (
        sessions.where(F.array_contains("step_set", F.lit(checkout)))
        .groupBy("week")
        .agg(
            F.count(F.lit(1)).alias("checkout_sessions"),
            F.count_if(~F.array_contains("step_set", F.lit(purchase))).cast("long").alias("abandoned"),
        )
        .withColumn("abandonment_rate", percentage("abandoned", "checkout_sessions"))
    )


def absorption_probabilities(p: np.ndarray, target: int) -> np.ndarray:
    """Smallest non-negative solution of x = P x with x[target] = 1.

    States that cannot reach ``target`` get 0; the others solve a linear
    system, which is non-singular once those states are removed.
    """
    n = p.shape[0]
    reach = {target}
    changed = True
    while changed:
        changed = False
        for a in range(n):
            if a not in reach and any(p[a, b] > 0 for b in reach):
                reach.add(a)
                changed = True
    x = np.zeros(n)
    x[target] = 1.0
    live = [a for a in sorted(reach) if a != target]
    if live:
        q = p[np.ix_(live, live)]
        r = p[live, target]
        x[live] = np.linalg.solve(np.eye(len(live)) - q, r)
    return np.clip(x, 0.0, 1.0)


def purchase_probability_by_step(
    spark: SparkSession,
    probabilities: DataFrame,
    funnel: Sequence[tuple[str, int]],
    target: str = "purchase",
) -> DataFrame:
    """Probability that a session at each funnel step eventually reaches ``target``.

    The move probabilities between funnel steps are aggregated by Spark
    (``next_step_probabilities``); the resulting matrix has one row and
    column per funnel step, so the absorbing-chain system is solved exactly
    on the driver. Moves to other values or exits leave the chain.
    ``funnel`` lists (step, position) pairs.
    """
    steps = [s for s, _ in funnel]
    positions = [int(p) for _, p in funnel]
    idx = {s: i for i, s in enumerate(steps)}
    entries = (
        probabilities.where(~F.col("is_exit") & F.col("from_step").isin(*steps) & F.col("to_step").isin(*steps))
        .select("from_step", "to_step", "probability")
        .collect()
    )
    p = np.zeros((len(steps), len(steps)))
    for r in entries:
        p[idx[r["from_step"]], idx[r["to_step"]]] = r["probability"]
    x = absorption_probabilities(p, idx[target]) if target in idx else np.zeros(len(steps))
    schema = T.StructType(
        [
            T.StructField("step", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("reach_probability", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(s, positions[i], float(x[i])) for i, s in enumerate(steps)], schema)
