"""Data-quality checks on raw events, flat rows and sessions.

Each check returns its violations as rows, so a caller can store the
details and summarise them (see ``data_quality_report``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.calendar import calendar_year, iso_week
from clickflow.functions.params import has_any_key, has_key

# Columns that must always be filled; user_id is empty before login by design.
REQUIRED_COLUMNS = ("event_timestamp", "event_name", "event_params", "user_pseudo_id", "session_id")
# Funnel keys and the value slot each must fill.
STRING_KEYS = ("step", "product", "currency")
INT_KEYS = ("amount",)
FUNNEL_KEYS = ("step", "product", "amount", "currency")

CHECKS = (
    "check_completeness",
    "check_value_types",
    "check_ranges",
    "check_session_uniqueness",
    "check_purchase_congruence",
    "check_step_order",
)


def check_completeness(events: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Missing values per required column; an empty parameter list counts as missing.

    One global aggregate (partial per task), then one row per column.
    """

    def missing(c: str) -> Column:
        if c == "event_params":
            return F.col(c).isNull() | (F.size(c) == 0)
        return F.col(c).isNull()

    counts = events.agg(*[F.count_if(missing(c)).cast("long").alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "violations")


def _misplaced(key: Column, int_value: Column, string_value: Column) -> Column:
    """A funnel parameter whose value sits in the wrong slot or is missing."""
    string_slot = key.isin(*STRING_KEYS) & (string_value.isNull() | int_value.isNotNull())
    int_slot = key.isin(*INT_KEYS) & (int_value.isNull() | string_value.isNotNull())
    return string_slot | int_slot


def check_value_types(flat: DataFrame, keys: Sequence[str] = FUNNEL_KEYS) -> DataFrame:
    """Funnel parameters with a missing value or one in the wrong slot, per key."""
    bad = _misplaced(F.col("key"), F.col("int_value"), F.col("string_value"))
    funnel = flat.where(F.col("key").isin(*keys))
    counts = funnel.agg(*[F.count_if((F.col("key") == F.lit(k)) & bad).cast("long").alias(k) for k in keys])
    return counts.unpivot([], list(keys), "key", "violations")


def check_ranges(flat: DataFrame, amount_key: str = "amount") -> DataFrame:
    """Every negative amount parameter, with its session."""
    return flat.where((F.col("key") == F.lit(amount_key)) & (F.col("int_value") < 0)).select(
        "session_id", "int_value"
    )


def check_session_uniqueness(events: DataFrame) -> DataFrame:
    """Sessions whose parameter rows fall into more than one (year, week).

    The session table keeps only one of these fragments, so this lists the
    sessions it truncates. A NULL (year, week) counts as one pair. Every
    parameter row shares its event's time, so the events that carry any
    parameter give the same pairs as the flat rows, at a fraction of the
    rows and reading only the parameter keys.
    """
    pair = F.struct(calendar_year("event_timestamp").alias("y"), iso_week("event_timestamp").alias("w"))
    return (
        events.where(F.size(F.col("event_params.key")) > 0)
        .groupBy("session_id")
        .agg(F.count_distinct(pair).alias("fragments"))
        .where(F.col("fragments") > 1)
    )


def check_purchase_congruence(flags: DataFrame) -> DataFrame:
    """Sessions that reached the purchase step but carry no product, from ``sessions.purchase_flags``."""
    return flags.where(F.col("reached_purchase") & ~F.col("has_product")).select("session_id")


def adjacent_steps(step_rows: DataFrame) -> DataFrame:
    """Every adjacent pair of a session's steps: ``session_id, week, from_step, to_step``.

    Takes the long-form step rows of ``sessions.kept_step_rows``.
    """
    return step_rows.where(~F.col("is_last")).select(
        "session_id", "week", F.col("step").alias("from_step"), F.col("next_step").alias("to_step")
    )


def check_step_order(step_rows: DataFrame, funnel_steps: DataFrame) -> DataFrame:
    """Adjacent steps that go backwards in the funnel order.

    Both steps must be funnel steps; pairs with NULL or other values are
    skipped, and equal neighbours are fine. A session moving backwards twice
    gives two rows.
    """
    order = funnel_steps.select("step", F.col("position").cast("int").alias("position"))
    a = order.select(F.col("step").alias("from_step"), F.col("position").alias("_from_pos"))
    b = order.select(F.col("step").alias("to_step"), F.col("position").alias("_to_pos"))
    return (
        adjacent_steps(step_rows)
        .join(a, "from_step")
        .join(b, "to_step")
        .where(F.col("_to_pos") < F.col("_from_pos"))
        .select("session_id", "from_step", "to_step")
    )


def session_id_collisions(events: DataFrame) -> DataFrame:
    """Session ids carried by more than one device, with the session's row count."""
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count_distinct("user_pseudo_id").alias("devices"), F.count(F.lit(1)).alias("events"))
        .where(F.col("devices") > 1)
    )


def unknown_products(flat: DataFrame, catalog: DataFrame, product_key: str = "product") -> DataFrame:
    """Product codes missing from the catalog, and whether a tidied form would match.

    Tidying removes leading and trailing ASCII spaces and upper-cases letters.
    Values are first reduced to one row per distinct code, so the catalog
    joins see only distinct codes.
    """
    codes = (
        flat.where((F.col("key") == F.lit(product_key)) & F.col("string_value").isNotNull())
        .groupBy(F.col("string_value").alias("product"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("session_id").alias("sessions"))
    )
    known = catalog.select("product").distinct()
    tidy = known.select(F.col("product").alias("_tidy"), F.lit(True).alias("near_match"))
    return (
        codes.join(known, "product", "left_anti")
        .withColumn("_tidy", F.upper(F.trim(F.col("product"))))
        .join(tidy, "_tidy", "left")
        .select("product", "rows", "sessions", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )


def step_name_variants(flat: DataFrame, funnel_steps: DataFrame, step_key: str = "step") -> DataFrame:
    """Step values outside the funnel vocabulary, with the step each tidies to.

    Tidying removes leading and trailing ASCII spaces and lower-cases
    letters; nothing else, so ``sign_up`` stays unmatched.
    """
    values = (
        flat.where((F.col("key") == F.lit(step_key)) & F.col("string_value").isNotNull())
        .groupBy(F.col("string_value").alias("raw_step"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    steps = funnel_steps.select("step").distinct()
    canon = steps.select(F.col("step").alias("_tidy"), F.col("step").alias("canonical"))
    return (
        values.join(steps, values["raw_step"] == steps["step"], "left_anti")
        .withColumn("_tidy", F.lower(F.trim(F.col("raw_step"))))
        .join(canon, "_tidy", "left")
        .select("raw_step", "rows", "canonical")
    )


def param_key_profile(flat: DataFrame) -> DataFrame:
    """How often each parameter key occurs and which value slots it fills."""
    return flat.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("int_value").alias("int_rows"),
        F.count("string_value").alias("string_rows"),
        F.count_if(F.col("int_value").isNull() & F.col("string_value").isNull()).cast("long").alias("empty_rows"),
        F.count_distinct("session_id").alias("sessions"),
    )


def quarantine_reason(params: str = "event_params") -> Column:
    """The first rule an event breaks, or NULL for a clean event.

    In order: no time, no session, no parameters, a funnel value in the
    wrong slot or missing, a negative amount.
    """
    p = F.col(params)

    def misplaced(x: Column) -> Column:
        return _misplaced(x["key"], x["value"]["int_value"], x["value"]["string_value"])

    def negative(x: Column) -> Column:
        return (x["key"] == F.lit("amount")) & (x["value"]["int_value"] < 0)

    return (
        F.when(F.col("event_timestamp").isNull(), F.lit("null_timestamp"))
        .when(F.col("session_id").isNull(), F.lit("null_session"))
        .when(p.isNull() | (F.size(p) == 0), F.lit("no_params"))
        .when(
            has_any_key(list(FUNNEL_KEYS), params) & F.exists(p, lambda x: F.coalesce(misplaced(x), F.lit(False))),
            F.lit("misplaced_value"),
        )
        .when(
            has_key("amount", params) & F.exists(p, lambda x: F.coalesce(negative(x), F.lit(False))),
            F.lit("negative_amount"),
        )
    )


def tag_events(events: DataFrame) -> DataFrame:
    """Events with a ``reason`` column: the first rule broken, NULL when clean."""
    return events.withColumn("reason", quarantine_reason())


def quarantined_events(events: DataFrame) -> DataFrame:
    """Events that break a rule, each with the first rule it breaks."""
    return tag_events(events).where(F.col("reason").isNotNull())


def clean_events(events: DataFrame) -> DataFrame:
    """Events that break no rule."""
    return tag_events(events).where(F.col("reason").isNull()).drop("reason")


def quality_summary(details: dict[str, DataFrame]) -> DataFrame:
    """One row per check: violations and whether it passed.

    The first two checks report counts per column or key, which are summed;
    the others list violations, which are counted.
    """
    parts = []
    for name in CHECKS:
        df = details[name]
        if name in ("check_completeness", "check_value_types"):
            v = df.agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("long").alias("violations"))
        else:
            v = df.agg(F.count(F.lit(1)).alias("violations"))
        parts.append(v.select(F.lit(name).alias("check"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)
