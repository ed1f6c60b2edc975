"""Every report with reference SQL matches it on the small and the odd tables."""

import pytest

from clickflow.plans import reference_sql, reference_sql_names
from clickflow.plans import reports
from tests.compare import diff, duck_rows, spark_rows

NAMES = reference_sql_names()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, data_dir, name, folder):
    d = data_dir / folder
    df = getattr(reports, name)(spark, str(d))
    got = spark_rows(df)
    want = duck_rows(reference_sql(name), d)
    assert got == want, diff(got, want)
