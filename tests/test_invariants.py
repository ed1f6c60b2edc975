"""Invariants of the conversion metrics on the larger test tables."""

from pyspark.sql import functions as F

from clickflow.operators import event_metrics, flatten, metrics, sessions
from clickflow.plans import tables
from tests.fixtures import CLEAN_FUNNEL, events_df


def test_dropped_never_exceeds_total_and_sums_to_last_steps(spark, data_dir):
    events = tables.events(spark, str(data_dir / "sf0.01"))
    summary = sessions.session_summary(events)
    conv = metrics.funnel_conversion(summary)
    assert conv.where((F.col("dropped") < 0) | (F.col("dropped") > F.col("total"))).count() == 0
    dropped = {r.week: r.d for r in conv.groupBy("week").agg(F.sum("dropped").alias("d")).collect()}
    ends = {
        r.week: r.n
        for r in summary.where(F.col("last_step").isNotNull()).groupBy("week").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert dropped == ends


def test_rates_lie_between_zero_and_hundred(spark, data_dir):
    events = tables.events(spark, str(data_dir / "sf0.01"))
    conv = metrics.funnel_conversion(sessions.session_summary(events))
    assert conv.where((F.col("conversion_rate") < 0) | (F.col("conversion_rate") > 100)).count() == 0


def test_routes_agree_on_clean_sessions(spark):
    events = events_df(spark, CLEAN_FUNNEL)
    flat = flatten.flat_rows(events)
    by_session = metrics.revenue_by_product_week(sessions.session_summary(events))
    by_event = event_metrics.revenue_from_events(flat).select("product", "week", "purchases", "revenue")
    assert sorted(map(tuple, by_session.collect())) == sorted(map(tuple, by_event.collect()))


def test_whole_span_revenue_loses_nothing(spark, data_dir):
    events = tables.events(spark, str(data_dir / "odd"))
    flat = flatten.flat_rows(events)
    whole = metrics.revenue_by_product_week(sessions.session_summary(events, span="whole"))
    buyers = flat.where((F.col("key") == "product") & F.col("string_value").isNotNull()).select(
        F.struct("session_id").alias("_s")
    ).distinct()
    amounts = flat.where(F.col("key") == "amount").withColumn("_s", F.struct("session_id")).join(buyers, "_s", "left_semi")
    assert whole.agg(F.sum("revenue")).first()[0] == amounts.agg(F.sum("int_value")).first()[0]
    assert whole.agg(F.sum("purchases")).first()[0] == buyers.count()
    fragment = metrics.revenue_by_product_week(sessions.session_summary(events))
    assert fragment.agg(F.sum("purchases")).first()[0] <= buyers.count()
