"""Column profiling to surface the nulls, placeholders and skewed values that key checks miss."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixledger.operators.frames import create_literal_df, union_by_name

# Struct field used to count and compare each data type. Timestamps become timestamp_ntz in UTC.
_VALUE_FIELD_BY_TYPE = {
    "string": "string",
    "int": "int",
    "date": "date",
    "timestamp_ntz": "timestamp_ntz",
    "timestamp": "timestamp_ntz",
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and distinct counts, plus its min, max and mode as strings.

    Each table is scanned once. Value counts are partially aggregated within each task, so a skewed
    value shuffles only one row per task. Ties for the mode are broken by the smallest value.
    """
    spark = next(iter(tables.values())).sparkSession
    zero_rows = [
        (name, column, 0) for name, df in tables.items() for column in df.columns
    ]
    zero_counts = create_literal_df(
        spark, zero_rows, "table_name string, column_name string, count long"
    )
    unpivoted = union_by_name(_unpivot_columns(name, df) for name, df in tables.items())
    value_counts = union_by_name(
        [unpivoted.groupBy("table_name", "column_name", "value").count(), zero_counts]
    )

    is_null = F.col("value").isNull()
    mode = F.min(F.when(~is_null, F.struct((-F.col("count")).alias("rarity"), "value")))
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        _format_value(F.min("value")).alias("min_value"),
        _format_value(F.max("value")).alias("max_value"),
        _format_value(mode["value"]).alias("top_value"),
        F.zeroifnull(-mode["rarity"]).alias("top_count"),
    )


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    def build_entry(column: str, dtype: str) -> Column:
        value = F.col(column)
        if dtype == "timestamp":
            epoch = F.lit("1970-01-01").cast("timestamp_ntz")
            value = F.timestamp_add("MICROSECOND", F.unix_micros(value), epoch)
        fields = (
            (
                value
                if field == _VALUE_FIELD_BY_TYPE[dtype]
                else F.lit(None).cast(field)
            ).alias(field)
            for field in dict.fromkeys(_VALUE_FIELD_BY_TYPE.values())
        )
        typed_value = F.when(value.isNotNull(), F.struct(*fields))
        return F.struct(F.lit(column).alias("column_name"), typed_value.alias("value"))

    entries = F.inline(
        F.array(*(build_entry(column, dtype) for column, dtype in df.dtypes))
    )
    return df.select(F.lit(table_name).alias("table_name"), entries)


def _format_value(value: Column) -> Column:
    # Use plain casts, because date_format would convert timestamp_ntz via the session time zone.
    timestamp_str = F.regexp_replace(
        value["timestamp_ntz"].cast("string"), r"(:\d\d)$", "$1."
    )
    padded = F.regexp_extract(F.concat(timestamp_str, F.lit("000000")), r".*\.\d{6}", 0)
    return F.coalesce(
        *(value[field].cast("string") for field in ("string", "int", "date")), padded
    )
