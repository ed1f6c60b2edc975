"""Stored jobs on a cluster whose warehouse is a folder that all machines mount."""

import pytest

from clickflow.plans import reports
from tests.fixtures import shop_folder

# The jobs, and how many rows each returns for the made-up events.
STORED = {
    "archive_events_by_week": 17,
    "backfill_revenue_weeks": 0,
    "dedupe_events": 17,
    "funnel_report_job": 9,
    "data_quality_report": 6,
    "ingest_events_table": 17,
    "customer_segments": 3,
    "purchase_ledger": 3,
    "purge_inactive_people": 17,
    "quarantine_invalid_events": 0,
    "repair_events": 17,
    "replace_table": 6,
    "run_pipeline": 9,
    "write_json_records": 9,
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return shop_folder(spark, tmp_path_factory.mktemp("shop"))


@pytest.mark.parametrize("name", STORED)
def test_job_stores_in_a_mounted_warehouse(spark, shop, monkeypatch, name):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    assert spark.conf.get("spark.sql.warehouse.dir").startswith("file:")
    assert getattr(reports, name)(spark, shop).count() == STORED[name]
