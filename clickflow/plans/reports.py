"""The reports of the funnel pipeline, each over a table folder.

Every function takes a Spark session and the folder holding the input
tables and returns a DataFrame. Event data never reaches the driver: the
only collected values are small parameter tables (the funnel order), the
5 x 5 funnel transition matrix and model coefficients. Stored jobs write
under the session's output folder. They compose the operators in
``clickflow.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import calendar
from clickflow.operators import (
    approx,
    campaigns,
    customers,
    event_metrics,
    flatten,
    metrics,
    paths,
    propensity,
    publication,
    quality,
    repair,
    revenue,
    search,
    sessions,
    traffic,
    users,
)
from clickflow.plans import jobs, tables
from clickflow.sources import events as sources_events
from clickflow.sources import sinks, storage


def flatten_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event parameter: the flat view."""
    return flatten.flatten_params(tables.events(spark, data_dir))


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session, kept fragment of its first week."""
    return sessions.session_table(tables.events(spark, data_dir))


def session_table_whole_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session, whole sessions across week and year ends."""
    return sessions.session_table(tables.events(spark, data_dir), span="whole")


def step_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered step values of each session's first week with steps."""
    return sessions.step_paths(tables.events(spark, data_dir))


def distinct_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct step value, compared exactly."""
    return flatten.distinct_steps(tables.flat(spark, data_dir))


def preview_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A handful of loaded events."""
    return sinks.preview(tables.events(spark, data_dir), n)


def _summary(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return sessions.session_summary(tables.events(spark, data_dir), **kw)


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of every step per week number, years pooled."""
    return metrics.funnel_conversion(_summary(spark, data_dir))


def funnel_conversion_iso_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of every step per ISO year and week; years never mix."""
    return metrics.funnel_conversion(_summary(spark, data_dir, calendar="iso"), by_year=True)


def revenue_by_product_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchasing sessions and revenue per product string and week."""
    return metrics.revenue_by_product_week(_summary(spark, data_dir))


def revenue_by_product_week_whole_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly product revenue over whole sessions."""
    return metrics.revenue_by_product_week(_summary(spark, data_dir, span="whole"))


def step_reach_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each named step, one row per week number."""
    return metrics.step_reach_by_week(_summary(spark, data_dir))


def step_conversion(spark: SparkSession, data_dir: str, step: str = "landing") -> DataFrame:
    """Conversion of one step per week number, rounded."""
    return metrics.step_conversion(_summary(spark, data_dir), step)


def step_conversion_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of the landing step per week number, unrounded."""
    return metrics.step_conversion_unrounded(_summary(spark, data_dir), "landing")


def revenue_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product and week from amount and product rows of a session."""
    return event_metrics.revenue_from_events(tables.flat(spark, data_dir))


def distinct_users_by_step_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per step value and week."""
    return event_metrics.distinct_users_by_step_week(tables.flat(spark, data_dir))


def step_conversion_from_events(spark: SparkSession, data_dir: str, step: str = "landing") -> DataFrame:
    """Unrounded conversion of one step per week over step paths."""
    return metrics.step_conversion_from_paths(sessions.step_path_summary(tables.events(spark, data_dir)), step)


def funnel_conversion_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of every step per week over step paths."""
    return metrics.funnel_conversion_from_paths(sessions.step_path_summary(tables.events(spark, data_dir)))


def route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the session route and the event route to conversion disagree."""
    events = tables.events(spark, data_dir)
    return metrics.route_reconciliation(
        metrics.funnel_conversion(sessions.session_summary(events)),
        metrics.funnel_conversion_from_paths(sessions.step_path_summary(events)),
    )


# Data quality -------------------------------------------------------------


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per required event column."""
    return quality.check_completeness(tables.events(spark, data_dir))


def check_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel parameters with a missing or misplaced value, per key."""
    return quality.check_value_types(tables.flat(spark, data_dir))


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative amount parameters."""
    return quality.check_ranges(tables.flat(spark, data_dir))


def check_session_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions spread over more than one (year, week)."""
    return quality.check_session_uniqueness(tables.events(spark, data_dir))


def check_purchase_congruence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a purchase step but no product."""
    return quality.check_purchase_congruence(sessions.purchase_flags(tables.events(spark, data_dir)))


def check_step_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent steps going backwards in the funnel order."""
    steps = sessions.kept_step_rows(tables.events(spark, data_dir))
    return quality.check_step_order(steps, tables.table(spark, data_dir, "funnel_steps"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six checks, store their details and a summary; return the summary."""
    return jobs.data_quality_job(
        tables.events(spark, data_dir),
        tables.table(spark, data_dir, "funnel_steps"),
        f"{storage.output_root(spark)}/data_quality_report",
    )


def quarantine_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean and quarantined events; return the quarantined ones with their reason."""
    return jobs.quarantine_job(tables.events(spark, data_dir), f"{storage.output_root(spark)}/quarantine")


def session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids shared by more than one device."""
    return quality.session_id_collisions(tables.events(spark, data_dir))


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes missing from the catalog."""
    return quality.unknown_products(tables.flat(spark, data_dir), tables.table(spark, data_dir, "product_catalog"))


def step_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step values outside the funnel vocabulary."""
    return quality.step_name_variants(tables.flat(spark, data_dir), tables.table(spark, data_dir, "funnel_steps"))


def param_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and value slots of each parameter key."""
    return quality.param_key_profile(tables.flat(spark, data_dir))


# Paths ----------------------------------------------------------------------


def _funnel(spark: SparkSession, data_dir: str) -> list[tuple[str, int]]:
    order = tables.table(spark, data_dir, "funnel_steps").select("step", "position").orderBy("position")
    return [(row.step, int(row.position)) for row in order.collect()]


def step_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between consecutive steps per week."""
    return paths.step_transitions(sessions.kept_step_rows(tables.events(spark, data_dir)))


def next_step_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each next step or of leaving, given the current step."""
    return paths.next_step_probabilities(sessions.kept_step_rows(tables.events(spark, data_dir)))


def top_paths_by_week(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most common complete step paths per week."""
    return paths.top_paths_by_week(session_table(spark, data_dir), k)


def ordered_funnel_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each funnel step in order, per week."""
    funnel = [s for s, _ in _funnel(spark, data_dir)]
    return paths.ordered_funnel_by_week(tables.events(spark, data_dir), funnel)


def cart_abandonment_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching checkout without purchase, per week."""
    return paths.cart_abandonment_by_week(_summary(spark, data_dir))


def purchase_probability_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of eventually reaching purchase from each funnel step."""
    probs = paths.next_step_probabilities(sessions.kept_step_rows(tables.events(spark, data_dir)))
    return paths.purchase_probability_by_step(spark, probs, _funnel(spark, data_dir))


# Revenue ----------------------------------------------------------------------


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.purchase_events(tables.events(spark, data_dir))


def _daily_usd(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    daily = revenue.daily_amounts(_purchases(spark, data_dir), key)
    return revenue.with_usd_rate(daily, tables.table(spark, data_dir, "fx_rates"))


def revenue_in_usd_by_product_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events and US-dollar revenue per product and week."""
    return revenue.revenue_in_usd_by_week(_daily_usd(spark, data_dir, "product"), "product")


def revenue_in_usd_by_session_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events and US-dollar revenue per session and week."""
    return revenue.revenue_in_usd_by_week(_daily_usd(spark, data_dir, "session_id"), "session_id")


def product_view_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog product: viewing and buying sessions, and the share of viewers who bought."""
    return revenue.product_view_to_purchase(
        tables.events(spark, data_dir), tables.table(spark, data_dir, "product_catalog")
    )


def revenue_by_category_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events and US-dollar revenue per catalog category and week."""
    return revenue.revenue_by_category_week(
        _daily_usd(spark, data_dir, "product"), tables.table(spark, data_dir, "product_catalog")
    )


def revenue_by_currency_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events and unconverted amounts per currency code and week."""
    return revenue.revenue_by_currency_week(_purchases(spark, data_dir))


def revenue_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per ISO year-week with the preceding week's and the change."""
    return revenue.revenue_week_over_week(_purchases(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most purchased products by purchase events."""
    return revenue.approx_top_products(_purchases(spark, data_dir), k)


# Devices ----------------------------------------------------------------------


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: activity, sessions, purchases and amount."""
    return users.user_summary(tables.events(spark, data_dir))


def step_reach_users_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices reaching each named step per (year, week)."""
    return users.step_reach_users_by_week(_summary(spark, data_dir))


def funnel_conversion_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel conversion per step and week counted in devices."""
    return users.funnel_conversion_by_user(_summary(spark, data_dir))


def identity_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices grouped through shared login accounts."""
    return users.identity_graph_components(tables.events(spark, data_dir))


def active_devices_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the devices active on that day, in the last 7 days and in the last 28 days."""
    return users.active_devices_by_day(tables.raw_events(spark, data_dir))


def search_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term, the sessions that searched for it and then viewed or bought something."""
    return search.search_to_purchase(tables.events(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices by the week they were first seen in, and how many come back in later weeks."""
    return users.weekly_retention_cohorts(tables.raw_events(spark, data_dir))


# Traffic ----------------------------------------------------------------------


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: events, times, duration, devices and weeks."""
    return traffic.session_stats(tables.events(spark, data_dir))


def late_arrivals_by_day(spark: SparkSession, data_dir: str, hours: float = 24) -> DataFrame:
    """Per arrival day: late, early-clock and timeless rows."""
    return traffic.late_arrivals_by_day(tables.raw_events(spark, data_dir), hours)


def event_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and devices per event name and hour."""
    return traffic.event_volume_hourly(tables.events(spark, data_dir))


def top_sessions_by_events(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The sessions with the most events."""
    return traffic.top_sessions_by_events(tables.events(spark, data_dir), k)


def rolling_7day_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase share of sessions over a sliding seven-day window."""
    return traffic.rolling_7day_purchase_rate(tables.events(spark, data_dir))


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt from 30-minute inactivity gaps per device."""
    return traffic.gap_sessions(tables.events(spark, data_dir))


def sample_sessions(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """All rows of a repeatable one-percent sample of sessions."""
    return traffic.sample_sessions(tables.events(spark, data_dir), fraction)


def bot_session_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and their devices, with the rules for automated traffic that they broke."""
    events = tables.events(spark, data_dir)
    return traffic.with_devices(traffic.bot_sessions(events), events)


# Approximate ------------------------------------------------------------------


def approx_distinct_users_by_step_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per step value and week."""
    return approx.approx_distinct_users_by_step_week(tables.flat(spark, data_dir))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate session duration quantiles per week."""
    return approx.approx_session_duration_quantiles(traffic.session_stats(tables.events(spark, data_dir)))


def approx_time_to_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate landing-to-purchase time quantiles per week."""
    return approx.approx_time_to_purchase_quantiles(tables.flat(spark, data_dir))


# Stored jobs ------------------------------------------------------------------


def ingest_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw events into the stored events table, replacing the last load."""
    return jobs.ingest_events_table(
        spark, tables.table_path(data_dir, "web_events"), f"{storage.output_root(spark)}/events"
    )


def archive_events_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events partitioned by calendar year and ISO week."""
    return jobs.archive_events_by_week(tables.events(spark, data_dir), f"{storage.output_root(spark)}/archive")


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events without copies, first arrival kept."""
    return jobs.store_deduped_events(
        spark, tables.table_path(data_dir, "web_events"), f"{storage.output_root(spark)}/deduped_events"
    )


def _known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.known_values(*[tables.table(spark, data_dir, t) for t in ("funnel_steps", "product_catalog", "fx_rates")])


def repair_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events with misspelt steps, products, currencies and amounts corrected."""
    path = f"{storage.output_root(spark)}/repaired_events"
    known = _known_values(spark, data_dir)
    return jobs.store_repaired_events(spark, tables.table_path(data_dir, "web_events"), known, path)


def purchase_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every purchase once in dollars, and the rejected ones with the reason; return those booked."""
    return jobs.store_purchase_ledger(
        tables.raw_events(spark, data_dir),
        _known_values(spark, data_dir),
        tables.table(spark, data_dir, "product_catalog"),
        tables.table(spark, data_dir, "fx_rates"),
        f"{storage.output_root(spark)}/purchase_ledger",
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought on all their devices."""
    people = users.identity_graph_components(tables.events(spark, data_dir))
    return customers.customer_segments(purchase_ledger(spark, data_dir), people)


def purge_inactive_people(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """Store the events without those of people not seen for ``days`` days on any of their devices."""
    return jobs.store_active_people(tables.raw_events(spark, data_dir), f"{storage.output_root(spark)}/kept_events", days)


def funnel_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the stored session table and weekly reports; returns funnel conversion."""
    return jobs.run_pipeline(spark, tables.table_path(data_dir, "web_events"), f"{storage.output_root(spark)}/report")


def backfill_revenue_weeks(spark: SparkSession, data_dir: str, first_week: int = 1, last_week: int = 5) -> DataFrame:
    """Recompute weekly product revenue for a range of weeks in the stored revenue table."""
    return jobs.backfill_revenue_weeks(
        tables.events(spark, data_dir),
        f"{storage.output_root(spark)}/revenue_weeks",
        first_week,
        last_week,
    )


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase probability of the last two weeks' sessions, learnt from earlier sessions."""
    return propensity.purchase_propensity(propensity.session_features(tables.events(spark, data_dir)))


def funnel_conversion_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel conversion per step and week after removing sessions flagged as automated."""
    events = tables.events(spark, data_dir)
    bots = traffic.bot_sessions(events).where("is_bot").select("session_id")
    summary = sessions.session_summary(events).join(bots, "session_id", "left_anti")
    return metrics.funnel_conversion(summary)


def campaign_revenue_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and dollar revenue per week and the campaign that last brought the device to the shop."""
    return campaigns.campaign_revenue_by_week(tables.events(spark, data_dir), tables.table(spark, data_dir, "fx_rates"))


def published_funnel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's funnel figures a day after its end, next to the final ones."""
    return publication.published_funnel_drift(tables.raw_events(spark, data_dir))


# Sources and sinks ------------------------------------------------------------


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event files as scanned, every column."""
    return sources_events.read_events(spark, tables.table_path(data_dir, "web_events"))


def conform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six declared event columns with their declared types."""
    return tables.events(spark, data_dir)


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its calendar year and ISO week."""
    return calendar.calendar_keys(tables.events(spark, data_dir))


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the session table, replacing any earlier copy, and read it back."""
    return sinks.replace_table(session_table(spark, data_dir), f"{storage.output_root(spark)}/sessions")


def register_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the events and the flat view so SQL can read them; query the flat view by name."""
    events = sinks.register_view(tables.events(spark, data_dir), "events")
    sinks.register_view(flatten.flatten_params(events), "events_unnested")
    return spark.sql(
        "SELECT event_timestamp, event_name, key, int_value, string_value, user_id, user_pseudo_id, session_id "
        "FROM events_unnested"
    )


def write_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write funnel conversion as JSON records (NULL fields kept) and read them back."""
    path = f"{storage.output_root(spark)}/funnel_conversion_json"
    result = funnel_conversion(spark, data_dir)
    sinks.write_json_records(result, path)
    return spark.read.schema(result.schema).json(path)


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` events in a repeatable order (time, session, device, name)."""
    ordered = tables.events(spark, data_dir).orderBy(
        F.col("event_timestamp").asc_nulls_last(), "session_id", "user_pseudo_id", "event_name"
    )
    return sinks.preview(ordered, n)


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full refresh job (same as ``funnel_report_job``)."""
    return funnel_report_job(spark, data_dir)


def funnel_conversion_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel conversion per step, week and the platform each session started on."""
    raw = tables.raw_events(spark, data_dir)
    platforms = sessions.session_attribute(raw, "platform")
    return metrics.funnel_conversion_by_segment(_summary(spark, data_dir), platforms, "platform")
