"""Event sources: the declared event schema, reading and conforming raw files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("int_value", T.IntegerType()),
        T.StructField("string_value", T.StringType()),
    ]
)
PARAM = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)]
)

# The six columns every job reads, in their declared order and types.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", T.ArrayType(PARAM)),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# The raw tracker export adds three delivery columns to the six above.
RAW_EXTRA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
RAW_SCHEMA = T.StructType(EVENT_SCHEMA.fields + RAW_EXTRA.fields)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw Parquet event files (a file, a folder or a glob) lazily.

    Nothing is read until an action runs, and Catalyst prunes the columns
    and pushes the filters of later operators into the scan.
    """
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan any Parquet table (catalog, rates, funnel order or stored output)."""
    return spark.read.parquet(path)


def _strict_cast(col: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Cast ``col`` to ``target``, failing the job where a value does not fit.

    Spark's plain cast truncates or wraps when ANSI mode is off, so a value
    that becomes NULL under ``try_cast`` while being non-NULL raises instead.
    A number with a fraction doesn't fit an integer type.
    """
    if source == target:
        return col
    converted = col.try_cast(target)
    if isinstance(source, (T.FloatType, T.DoubleType, T.DecimalType)) and isinstance(
        target, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    ):
        converted = F.when(F.round(col) == col, converted)
    return F.when(col.isNull() | converted.isNotNull(), converted).otherwise(
        F.raise_error(F.concat(F.lit(f"value does not fit {target.simpleString()} in {name}: "), col.cast("string")))
    ).cast(target)


def _field(struct_type: T.DataType, name: str) -> T.DataType | None:
    if isinstance(struct_type, T.StructType) and name in struct_type.fieldNames():
        return struct_type[name].dataType
    return None


def _conform_params(col: Column, source: T.DataType) -> Column:
    """Rebuild each parameter struct by field name, casting the leaves strictly."""
    if source == EVENT_SCHEMA["event_params"].dataType:
        return col
    if not isinstance(source, T.ArrayType):
        raise TypeError(f"event_params must be an array of structs, found {source.simpleString()}")
    elem = source.elementType
    value_type = _field(elem, "value")
    key_type = _field(elem, "key")
    if key_type is None or value_type is None:
        raise TypeError(f"event_params elements need key and value fields, found {elem.simpleString()}")
    int_type = _field(value_type, "int_value")
    str_type = _field(value_type, "string_value")

    def rebuild(p: Column) -> Column:
        iv = (
            _strict_cast(p["value"]["int_value"], int_type, T.IntegerType(), "int_value")
            if int_type is not None
            else F.lit(None).cast("int")
        )
        sv = (
            _strict_cast(p["value"]["string_value"], str_type, T.StringType(), "string_value")
            if str_type is not None
            else F.lit(None).cast("string")
        )
        value = F.when(p["value"].isNull(), F.lit(None).cast(PARAM_VALUE)).otherwise(
            F.struct(iv.alias("int_value"), sv.alias("string_value"))
        )
        return F.when(p.isNull(), F.lit(None).cast(PARAM)).otherwise(
            F.struct(
                _strict_cast(p["key"], key_type, T.StringType(), "key").alias("key"),
                value.alias("value"),
            )
        )

    return F.transform(col, rebuild)


def conform_events(raw: DataFrame, keep_delivery: bool = False) -> DataFrame:
    """Keep the six event columns, in order, with their declared types.

    Struct fields are matched by name, not position, and a value that does
    not fit its declared type fails the job instead of being changed. With
    ``keep_delivery`` the three delivery columns (event date, platform and
    arrival time) are kept after the six.
    """
    fields = {f.name: f.dataType for f in raw.schema.fields}
    wanted = RAW_SCHEMA.fields if keep_delivery else EVENT_SCHEMA.fields
    cols = []
    for f in wanted:
        if f.name not in fields:
            raise ValueError(f"event files lack column {f.name}")
        src = fields[f.name]
        if f.name == "event_params":
            cols.append(_conform_params(F.col(f.name), src).alias(f.name))
        else:
            cols.append(_strict_cast(F.col(f.name), src, f.dataType, f.name).alias(f.name))
    return raw.select(*cols)


def load_events(spark: SparkSession, path: str) -> DataFrame:
    """Read and conform events in one step: the six declared columns."""
    return conform_events(read_events(spark, path))
