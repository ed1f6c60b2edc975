"""Physical plans: pruned scans, no Python in the hot path, one exchange for the session roll-up."""

import contextlib
import io
import re

import pytest

from clickflow.plans import reports


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize(
    "name",
    ["funnel_conversion", "session_table", "revenue_from_events", "step_reach_by_week", "gap_sessions", "user_summary"],
)
def test_no_python_udfs(spark, data_dir, name):
    text = plan_text(getattr(reports, name)(spark, str(data_dir / "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_flagship_scan_is_pruned(spark, data_dir):
    text = plan_text(reports.funnel_conversion(spark, str(data_dir / "sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<.*)", text)
    assert schemas, text
    for s in schemas:
        assert "user_id" not in s and "ingested_at" not in s and "platform" not in s
    assert "PushedFilters: [IsNotNull(event_params)]" in text


def test_session_rollup_shares_one_exchange(spark, data_dir, no_broadcast):
    df = reports.funnel_conversion(spark, str(data_dir / "sf0.001"))
    text = plan_text(df)
    # funnel rows and per-session markers are unioned and shuffled once on the fragment key
    frag_exchanges = re.findall(r"hashpartitioning\(_frag#\d+", text)
    assert len(frag_exchanges) == 1, text
    assert "Join" not in text.split("hashpartitioning(_frag")[0].split("\n")[-1]
