"""Detect schema drift by comparing observed JSON fields with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.sources.scratch import stage


def profile_fields(
    df: DataFrame, column: str, time_col: str, schema: StructType
) -> DataFrame:
    """Report each field's non-null, null and absent counts, JSON types and first-seen time.

    ``column`` holds objects read as ``VARIANT_MAP``. The result has one row per field name found
    in those objects or declared in ``schema``.
    """
    fields_df = df.where(F.col(column).isNotNull()).select(
        time_col, F.posexplode_outer(column).alias("place", "field_name", "value")
    )
    outer_type_sql = "substring_index(schema_of_variant(value), '<', 1) AS type"
    json_type_sql = """CASE
        WHEN type IN ('ARRAY', 'BOOLEAN', 'OBJECT', 'STRING') THEN lower(type)
        WHEN type <> 'VOID' THEN 'number' END"""
    # Count each object at its first field to get the total object count in the same pass.
    stats_df = stage(
        fields_df.groupBy("field_name", F.expr(outer_type_sql))
        .agg(
            F.count("*").alias("uses"),
            F.expr("count_if(coalesce(place, 0) = 0) AS objects"),
            F.min(time_col).alias("first_seen"),
        )
        .withColumn("kind", F.expr(json_type_sql))
    )
    object_count = stats_df.agg(F.sum("objects")).first()[0] or 0
    names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(schema.names)).alias("field_name")
    )
    return (
        stats_df.where("field_name IS NOT NULL")
        .unionByName(names_df, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.expr("bool_or(uses IS NULL) AS declared"),
            F.expr("coalesce(sum(uses) FILTER (WHERE kind IS NOT NULL), 0) AS filled"),
            F.expr("coalesce(sum(uses) FILTER (WHERE kind IS NULL), 0) AS `nulls`"),
            F.expr(f"{object_count} - coalesce(sum(uses), 0) AS absent"),
            F.expr("array_join(sort_array(collect_set(kind)), ',') AS json_types"),
            F.min("first_seen").alias("first_seen"),
        )
    )
