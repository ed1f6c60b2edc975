"""Session roll-ups of the events' funnel parameters.

A session (``session_id``; NULL is one session) may span several weeks.
The fragment route groups parameter rows by (session, year, week) and keeps,
per session, only the fragment that holds its earliest event; the
whole-span route keeps the session in one piece.

The roll-up is built for large, skewed data:

* The kept fragment and the session's user are named by one aggregate over
  the *events* (one row per event, reading only the parameter keys), not
  over the much larger flat rows.
* The heavy aggregate reads only rows keyed ``step``, ``product``,
  ``amount`` or ``currency`` (a small share of all parameters), plus one
  marker row per session for its kept fragment. Both are unioned and
  grouped once on a null-safe struct key (``session_id, year, week``): the
  marker keeps sessions without funnel parameters and discards the other
  fragments, with no join and a single shuffle.
* The struct key spreads a session that spans many weeks (a monitoring
  bot) over as many groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.calendar import MS_PER_HOUR, calendar_year, iso_week, iso_year
from clickflow.functions.ordering import joined_or_null, last_value, list_or_null, row_order_key, sorted_keys
from clickflow.operators.flatten import flat_rows

SESSION_COLUMNS = ["session_id", "user_pseudo_id", "week", "year", "steps", "product", "amount", "currency"]
SUMMARY_COLUMNS = [
    "session_id",
    "user_pseudo_id",
    "week",
    "year",
    "step_set",
    "last_step",
    "product",
    "amount",
    "currency",
]


def _year_fn(calendar: str):
    if calendar == "gregorian":
        return calendar_year
    if calendar == "iso":
        return iso_year
    raise ValueError("calendar must be 'gregorian' or 'iso'")


def _frag_key(ts: Column, span: str, calendar: str, with_year: bool = True) -> Column:
    """The fragment a row (or a session's first event) belongs to."""
    if span == "whole":
        return F.struct(F.col("session_id").alias("session_id"))
    if span != "fragment":
        raise ValueError("span must be 'fragment' or 'whole'")
    parts = [F.col("session_id").alias("session_id")]
    if with_year:
        parts.append(_year_fn(calendar)(ts).alias("year"))
    parts.append(iso_week(ts).alias("week"))
    return F.struct(*parts)


def first_events(events: DataFrame) -> DataFrame:
    """Per session: time and device of its earliest event that has parameters.

    NULL times sort last and ties go to the smallest device id. Only the
    parameter keys are read, so the scan skips the parameter values.
    """
    first = F.min(
        F.struct(
            F.col("event_timestamp").isNull().alias("n"),
            F.col("event_timestamp").alias("t"),
            F.col("user_pseudo_id").alias("u"),
        )
    )
    return (
        events.where(F.size(F.col("event_params.key")) > 0)
        .groupBy("session_id")
        .agg(first.alias("_first"))
        .select("session_id", F.col("_first.t").alias("_t0"), F.col("_first.u").alias("_user"))
    )


def _rollup(
    markers: DataFrame,
    rows: DataFrame,
    span: str,
    calendar: str,
    aggs: Sequence[Column],
    with_year: bool = True,
) -> DataFrame:
    """Group funnel rows and one marker per kept fragment; keep marked groups only."""
    marked = markers.select(
        _frag_key(F.col("_t0"), span, calendar, with_year).alias("_frag"),
        F.lit(True).alias("_marker"),
        "_t0",
        "_user",
    )
    keyed = rows.select(
        _frag_key(F.col("event_timestamp"), span, calendar, with_year).alias("_frag"),
        F.lit(False).alias("_marker"),
        "event_timestamp",
        "param_pos",
        "key",
        "int_value",
        "string_value",
    )
    both = keyed.unionByName(marked, allowMissingColumns=True)
    grouped = (
        both.groupBy("_frag")
        .agg(
            F.max("_marker").alias("_kept"),
            F.max("_t0").alias("_t0"),
            F.max("_user").alias("user_pseudo_id"),
            *aggs,
        )
        .where(F.col("_kept"))
        .withColumn("session_id", F.col("_frag.session_id"))
    )
    if span == "whole":
        return grouped.withColumn("week", iso_week(F.col("_t0"))).withColumn(
            "year", _year_fn(calendar)(F.col("_t0"))
        )
    grouped = grouped.withColumn("week", F.col("_frag.week"))
    return grouped.withColumn("year", F.col("_frag.year")) if with_year else grouped


def _funnel_rows(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return flat_rows(events).where(F.col("key").isin(*keys))


def session_table(
    events: DataFrame,
    span: str = "fragment",
    calendar: str = "gregorian",
    separator: str = "",
    step_key: str = "step",
    product_key: str = "product",
    amount_key: str = "amount",
    currency_key: str = "currency",
) -> DataFrame:
    """One row per session: ordered steps, joined products and currencies, summed amount.

    Steps keep NULL values and are ordered by (time, position in the
    event's list, value with NULL first); ``steps`` is NULL when the
    session sent no step. ``product`` and ``currency`` join their non-NULL
    values in that order with ``separator``; ``amount`` sums the amount
    parameters. The user is that of the earliest event, ties to the
    smallest id. Events without parameters play no part.

    ``span="fragment"`` keeps the fragment of the (year, week) holding the
    session's earliest event, as the weekly reports do; ``span="whole"``
    aggregates the full session into the week of its earliest event.
    ``calendar="iso"`` uses ISO week-numbering years.
    """
    key = F.col("key")
    rows = _funnel_rows(events, [step_key, product_key, amount_key, currency_key])
    grouped = _rollup(
        first_events(events),
        rows,
        span,
        calendar,
        [
            sorted_keys(key == F.lit(step_key)).alias("_steps"),
            sorted_keys(key == F.lit(product_key), drop_null_values=True).alias("_products"),
            F.sum(F.when(key == F.lit(amount_key), F.col("int_value"))).cast("long").alias("amount"),
            sorted_keys(key == F.lit(currency_key), drop_null_values=True).alias("_currencies"),
        ],
    )
    return grouped.select(
        "session_id",
        "user_pseudo_id",
        "week",
        "year",
        list_or_null(F.col("_steps")).alias("steps"),
        joined_or_null(F.col("_products"), separator).alias("product"),
        "amount",
        joined_or_null(F.col("_currencies"), separator).alias("currency"),
    )


def session_summary(
    events: DataFrame,
    span: str = "fragment",
    calendar: str = "gregorian",
    separator: str = "",
    step_key: str = "step",
    product_key: str = "product",
    amount_key: str = "amount",
    currency_key: str = "currency",
) -> DataFrame:
    """The session table reduced to what the funnel metrics read.

    Same sessions, weeks, years, users, products, amounts and currencies as
    ``session_table``, but instead of the full ordered step list it keeps
    ``step_set`` (the distinct non-NULL steps) and ``last_step`` (the last
    element, possibly NULL). Both are partial aggregates bounded by the step
    vocabulary, so a bot session with millions of steps never builds and
    sorts one giant list in one task.
    """
    key = F.col("key")
    is_step = key == F.lit(step_key)
    rows = _funnel_rows(events, [step_key, product_key, amount_key, currency_key])
    grouped = _rollup(
        first_events(events),
        rows,
        span,
        calendar,
        [
            F.collect_set(F.when(is_step, F.col("string_value"))).alias("step_set"),
            last_value(is_step).alias("last_step"),
            sorted_keys(key == F.lit(product_key), drop_null_values=True).alias("_products"),
            F.sum(F.when(key == F.lit(amount_key), F.col("int_value"))).cast("long").alias("amount"),
            sorted_keys(key == F.lit(currency_key), drop_null_values=True).alias("_currencies"),
        ],
    )
    return grouped.select(
        "session_id",
        "user_pseudo_id",
        "week",
        "year",
        "step_set",
        "last_step",
        joined_or_null(F.col("_products"), separator).alias("product"),
        "amount",
        joined_or_null(F.col("_currencies"), separator).alias("currency"),
    )


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    """Turn a stored session table into the summary the metrics read."""
    return sessions.select(
        "session_id",
        "user_pseudo_id",
        "week",
        "year",
        F.coalesce(F.array_distinct(F.array_compact("steps")), F.array().cast("array<string>")).alias("step_set"),
        F.try_element_at("steps", F.lit(-1)).alias("last_step"),
        "product",
        "amount",
        "currency",
    )


def _step_rollup(events: DataFrame, step_key: str, aggs: Sequence[Column]) -> DataFrame:
    steps = flat_rows(events).where(F.col("key") == F.lit(step_key))
    firsts = steps.groupBy("session_id").agg(F.min("event_timestamp").alias("_t0"))
    markers = firsts.withColumn("_user", F.lit(None).cast("string"))
    return _rollup(markers, steps, "fragment", "gregorian", aggs, with_year=False)


def step_paths(events: DataFrame, step_key: str = "step") -> DataFrame:
    """Per session, the ordered step values of one week, years ignored.

    Only step rows take part: the kept week is that of the session's
    earliest step row, so it can differ from ``session_table``'s week.
    Sessions without step rows are absent.
    """
    is_step = F.col("key") == F.lit(step_key)
    grouped = _step_rollup(events, step_key, [sorted_keys(is_step).alias("_steps")])
    return grouped.select("session_id", "week", list_or_null(F.col("_steps")).alias("steps"))


def step_path_summary(events: DataFrame, step_key: str = "step") -> DataFrame:
    """``step_paths`` reduced to ``step_set`` and ``last_step`` per session."""
    is_step = F.col("key") == F.lit(step_key)
    grouped = _step_rollup(
        events,
        step_key,
        [F.collect_set(F.when(is_step, F.col("string_value"))).alias("step_set"), last_value(is_step).alias("last_step")],
    )
    return grouped.select("session_id", "week", "step_set", "last_step")


# Mergeable fragment state ----------------------------------------------------
#
# A fragment's aggregates can be merged: the earliest event is a minimum,
# the ordered lists are sorted unions of their sort keys and the amount is
# a sum. Batches of events can therefore be reduced to fragment partials
# independently, stored, and merged later; the session table follows from
# the merged fragments. This is what lets incremental and streaming jobs
# avoid rescanning raw events.

PARTIAL_COLUMNS = ["_frag", "_first", "_steps", "_products", "_currencies", "amount"]


def fragment_partials(
    events: DataFrame,
    step_key: str = "step",
    product_key: str = "product",
    amount_key: str = "amount",
    currency_key: str = "currency",
) -> DataFrame:
    """One partial per (session, year, week) fragment present in ``events``.

    ``_first`` is the earliest event with parameters (time with NULL last,
    device); ``_steps``, ``_products`` and ``_currencies`` hold sorted keys
    ``(n, t, p, v)`` of the funnel values; ``amount`` sums the amounts.
    """
    first = F.struct(
        F.col("event_timestamp").isNull().alias("n"),
        F.col("event_timestamp").alias("t"),
        F.col("user_pseudo_id").alias("u"),
    )
    frag = _frag_key(F.col("event_timestamp"), "fragment", "gregorian")
    heads = events.where(F.size(F.col("event_params.key")) > 0).select(frag.alias("_frag"), first.alias("_head"))
    rows = _funnel_rows(events, [step_key, product_key, amount_key, currency_key]).select(
        frag.alias("_frag"), "event_timestamp", "param_pos", "key", "int_value", "string_value"
    )
    key = F.col("key")
    return (
        rows.unionByName(heads, allowMissingColumns=True)
        .groupBy("_frag")
        .agg(
            F.min("_head").alias("_first"),
            sorted_keys(key == F.lit(step_key)).alias("_steps"),
            sorted_keys(key == F.lit(product_key), drop_null_values=True).alias("_products"),
            sorted_keys(key == F.lit(currency_key), drop_null_values=True).alias("_currencies"),
            F.sum(F.when(key == F.lit(amount_key), F.col("int_value"))).cast("long").alias("amount"),
        )
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partials of the same fragment (from several batches) into one."""

    def merged(c: str) -> Column:
        return F.array_sort(F.flatten(F.collect_list(c)))

    return partials.groupBy("_frag").agg(
        F.min("_first").alias("_first"),
        merged("_steps").alias("_steps"),
        merged("_products").alias("_products"),
        merged("_currencies").alias("_currencies"),
        F.sum("amount").alias("amount"),
    )


def sessions_from_fragments(fragments: DataFrame, separator: str = "") -> DataFrame:
    """The session table from merged fragments: each session keeps its earliest fragment.

    Fragments of one session are few (one per week it touched), so choosing
    the earliest is a window over a handful of rows per session.
    """
    w = Window.partitionBy(F.col("_frag.session_id")).orderBy(F.col("_first").asc_nulls_last())
    kept = fragments.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return kept.select(
        F.col("_frag.session_id").alias("session_id"),
        F.col("_first.u").alias("user_pseudo_id"),
        F.col("_frag.week").alias("week"),
        F.col("_frag.year").alias("year"),
        list_or_null(F.col("_steps")).alias("steps"),
        joined_or_null(F.col("_products"), separator).alias("product"),
        "amount",
        joined_or_null(F.col("_currencies"), separator).alias("currency"),
    )


def kept_fragments(events: DataFrame) -> DataFrame:
    """The kept fragment of every session: ``_frag`` = (session_id, year, week)."""
    return first_events(events).select(_frag_key(F.col("_t0"), "fragment", "gregorian").alias("_frag"))


def step_order() -> list[Column]:
    """The order of a session's step rows: time, position in the event's list, value with NULL first."""
    return [F.col("event_timestamp").asc_nulls_last(), F.col("param_pos").asc(), F.col("string_value").asc_nulls_first()]


def fragment_steps(events: DataFrame, step_key: str = "step") -> DataFrame:
    """All step rows with the fragment (``_frag``) and the hour (``_hour``) they fall into."""
    steps = flat_rows(events).where(F.col("key") == F.lit(step_key))
    return steps.withColumns(
        {
            "_frag": _frag_key(F.col("event_timestamp"), "fragment", "gregorian"),
            "_hour": F.floor(F.col("event_timestamp") / F.lit(MS_PER_HOUR)),
        }
    )


def kept_step_rows(events: DataFrame, step_key: str = "step") -> DataFrame:
    """The step rows of each session's kept fragment, each with the step after it.

    Columns: ``session_id, week, year, step, next_step, is_last``. This is
    the session table's step list in long form. Rows are ordered within each
    hour of a fragment; the last step of an hour is followed by the first one of
    the next hour that has any, which one summary row per hour tells. So the
    steps of a session that holds a large share of all rows are sorted by many
    tasks, and none of them is ever part of one long array.
    """
    rows = fragment_steps(events, step_key)
    in_hour = Window.partitionBy("_frag", "_hour").orderBy(*step_order())
    inside = rows.select(
        "_frag", F.col("string_value").alias("step"), F.lead(row_order_key()).over(in_hour).alias("_next")
    ).where(F.col("_next").isNotNull())
    hours = rows.groupBy("_frag", "_hour").agg(
        F.min(row_order_key()).alias("_head"), F.max(row_order_key()).alias("_tail")
    )
    next_hour = F.lead("_head").over(Window.partitionBy("_frag").orderBy("_hour"))
    between = hours.select("_frag", F.col("_tail.v").alias("step"), next_hour.alias("_next"))
    return (
        inside.unionByName(between)
        .join(kept_fragments(events), "_frag", "left_semi")
        .select(
            F.col("_frag.session_id").alias("session_id"),
            F.col("_frag.week").alias("week"),
            F.col("_frag.year").alias("year"),
            "step",
            F.col("_next.v").alias("next_step"),
            F.col("_next").isNull().alias("is_last"),
        )
    )


def purchase_flags(
    events: DataFrame, purchase_step: str = "purchase", step_key: str = "step", product_key: str = "product"
) -> DataFrame:
    """Per session of the session table: whether it reached the purchase step, and whether it has a product."""
    key = F.col("key")
    reached = (key == F.lit(step_key)) & (F.col("string_value") == F.lit(purchase_step))
    product = (key == F.lit(product_key)) & F.col("string_value").isNotNull()
    flags = [F.count_if(reached).alias("_reached"), F.count_if(product).alias("_products")]
    grouped = _rollup(first_events(events), _funnel_rows(events, [step_key, product_key]), "fragment", "gregorian", flags)
    return grouped.select(
        "session_id", (F.col("_reached") > 0).alias("reached_purchase"), (F.col("_products") > 0).alias("has_product")
    )


def session_attribute(raw_events: DataFrame, column: str) -> DataFrame:
    """Per session, ``column`` of its earliest event with parameters.

    Same earliest event as the session table uses for its user (NULL times
    last, ties to the smallest value); returns ``session_id`` and the value.
    """
    first = F.min(
        F.struct(
            F.col("event_timestamp").isNull().alias("n"),
            F.col("event_timestamp").alias("t"),
            F.col(column).alias("v"),
        )
    )
    return (
        raw_events.where(F.size(F.col("event_params.key")) > 0)
        .groupBy("session_id")
        .agg(first.alias("_first"))
        .select("session_id", F.col("_first.v").alias(column))
    )
