"""Helpers for computing per-document results on narrow rows and joining them to the full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from mixledger.runtime import materialized


def row_key(docs: DataFrame, id_column: str) -> Column:
    """Build a ``key`` struct of the row's ``id`` and a ``digest`` of its content.

    The digest distinguishes rows with null or duplicate ids. Each value is hashed separately with a
    null flag, because different rows can have the same string representation.
    """
    hash_inputs = []
    for field in docs.schema:
        value = F.struct("*")[field.name]
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        hash_inputs += [
            value.isNull(),
            F.to_json(value) if is_nested else value.cast("string"),
        ]
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*hash_inputs).alias("digest")
    ).alias("key")


def with_struct_fields(docs: DataFrame, fields: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names."""
    return _unpack_rows(docs.select(F.struct("*").alias("row"), fields.alias("fields")))


def join_decisions(docs: DataFrame, decisions: DataFrame, id_column: str) -> DataFrame:
    """Join each row of ``decisions`` to one row of ``docs`` on ``key``, adding its other columns.

    Duplicate rows are dropped within each task before the shuffle, which avoids hot keys.
    """
    # Join keys that differ in nullability would be cast by the join, causing an extra shuffle.
    key = row_key(docs, id_column).cast(decisions.schema["key"].dataType).alias("key")
    deduped_df = docs.select(key, F.struct("*").alias("row")).dropDuplicates(["key"])
    fields = F.struct(*decisions.drop("key").columns).alias("fields")
    return _unpack_rows(deduped_df.join(decisions.select("key", fields), "key"))


def _unpack_rows(packed_df: DataFrame) -> DataFrame:
    new_columns = {name.lower() for name in packed_df.schema["fields"].dataType.names}
    retained_columns = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in retained_columns), "fields.*"
    )


def with_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add a column for each named amount with its sum over the preceding rows of the same group.

    Rows are range-partitioned evenly regardless of group skew. A window runs within each partition,
    and only one subtotal per partition and group is summed across partitions. ``df`` is read twice,
    so it should be materialized.
    """
    partitioned_df = materialized(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_key = F.struct(*group_by, "_range").alias("_part")
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    offset_window = preceding_rows.partitionBy(*group_by).orderBy("_range")
    local_window = preceding_rows.partitionBy("_part").orderBy(*order_by)
    offsets_df = (
        partitioned_df.groupBy(*group_by, "_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            partition_key,
            *(
                F.zeroifnull(F.sum(name).over(offset_window)).alias(name)
                for name in amounts
            ),
        )
    )
    prefix_sums = {
        name: F.col(name) + F.zeroifnull(F.sum(amount).over(local_window))
        for name, amount in amounts.items()
    }
    joined_df = partitioned_df.select("*", partition_key).join(offsets_df, "_part")
    return joined_df.withColumns(prefix_sums).drop("_part", "_range")
