"""End-to-end plans: each report as a function of a Spark session and a table folder."""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what report ``name`` returns.

    The statements read the input tables as views named ``web_events``,
    ``product_catalog``, ``fx_rates`` and ``funnel_steps``; they serve as
    independent checks of the Spark plans on small data.
    """
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
