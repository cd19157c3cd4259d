"""Partitioning helpers for processing a table in sequential slices or in parallel across cores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from veleta.session import is_local
from veleta.sources.scratch import materialize


def build_range_predicates(
    df: DataFrame, range_key: Column, num_ranges: int
) -> list[Column]:
    """Build predicates that split an integer key into up to `num_ranges` ranges.

    The ranges hold about the same number of distinct values. Every row matches exactly one
    predicate, and rows with equal keys stay together. Returns an empty list for empty input.
    """
    if num_ranges < 1:
        raise ValueError("parts must be at least 1")
    values_df = df.select(range_key.alias("value")).distinct()
    # Quantiles are estimated as doubles, so use offsets from the minimum to keep large ids distinct.
    min_subquery = values_df.agg(F.min("value")).scalar()
    offsets_df = values_df.withColumn(
        "offset", col("value").cast("decimal(20,0)") - min_subquery
    )
    fractions = [i / num_ranges for i in range(1, num_ranges + 1)]
    min_value, quantiles = offsets_df.agg(
        F.min("value"), percentile_approx("offset", fractions)
    ).first()
    if min_value is None:
        return []
    boundaries = [min_value + int(offset) for offset in sorted(set(quantiles))[:-1]]
    lower_bounds = [lit(True), *[range_key > boundary for boundary in boundaries]]
    upper_bounds = [*[range_key <= boundary for boundary in boundaries], lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number in the given order. Unlike a global window, this sorts in parallel."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_cols))
    offsets, next_row_number = {0: 0}, 1
    partition_stats_df = indexed_df.groupBy("_range").agg(F.min(output_col), count("*"))
    for partition_id, min_id, row_count in sorted(partition_stats_df.collect()):
        offsets[partition_id] = next_row_number - min_id
        next_row_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L" for partition_id in range(max(offsets) + 1)
    )
    return indexed_df.withColumn(
        output_col, col(output_col) + expr(f"array({offsets_sql})[_range]")
    ).drop("_range")


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses every core, including those the cluster has yet to allocate."""
    sc = spark.sparkContext
    if is_local(spark):
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Hash-partition on all columns to distribute distinct rows across all cores.

    Spark would leave a small table in one task, a bottleneck if each row is about to be exploded.
    """
    return df.repartition(get_target_parallelism(df.sparkSession), *df.columns)


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance the result of an aggregation or window before joining it to rows with a hot key.

    Spark splits a skewed join only if both sides come directly from the join's own shuffle. `df`
    is already partitioned by the join key, so Spark would otherwise skip its shuffle and the split.
    """
    return df.hint("rebalance")
