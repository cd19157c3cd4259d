"""Audit counts that reconcile the inputs and outputs of the two pipeline stages."""

from collections.abc import Mapping
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from veleta.operators import payloads
from veleta.operators.cleaning import fill_numbers, fill_text, is_missing
from veleta.operators.series import build_hour_bitmaps
from veleta.sources.scratch import materialize


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count missing values before and after filling, per column and in total, in a single pass."""
    flag_names = {
        field.name: f"_missing_{index}" for index, field in enumerate(df.schema)
    }
    missing_exprs = {field.name: is_missing(field) for field in df.schema}
    flagged_df = df.withColumns(
        {flag_names[name]: missing_exprs[name] for name in df.columns}
    )

    def build_stats(label: str, columns: list[str]) -> Column:
        missing_before = reduce(add, [count_if(flag_names[name]) for name in columns])
        missing_after = reduce(add, [count_if(missing_exprs[name]) for name in columns])
        any_missing = reduce(or_, [col(flag_names[name]) for name in columns])
        return struct(
            lit(label).alias("column_name"),
            (count("*") * len(columns)).alias("n_cells"),
            missing_before.alias("missing_before"),
            (missing_before - missing_after).alias("replaced"),
            missing_after.alias("remaining"),
            count_if(any_missing).alias("rows_affected"),
        )

    stats = [build_stats(name, [name]) for name in df.columns] + [
        build_stats("total", df.columns)
    ]
    stats_df = fill_text(fill_numbers(flagged_df)).agg(array(*stats).alias("lines"))
    return stats_df.select(inline("lines"))


def audit_metadata_join(raw_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Classify each city's metadata join: no match, one match, multiple matches or unused metadata."""
    state = (
        when(col("n_hours") == 0, "unused")
        .when(col("n_matches") == 0, "unmatched")
        .when(col("n_matches") == 1, "matched")
        .otherwise("repeated")
    )
    return _count_join_rows_by_city(raw_df, metadata_df).select(
        "city", state.alias("state"), "n_hours", "n_matches", "joined_rows"
    )


def compute_processing_counts(raw_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Compute the row count after each step of stage two without running the steps."""
    city_days_df = fill_text(raw_df).select("ciudad", "fecha").distinct()
    return _aggregate_metrics(
        _count_join_rows_by_city(raw_df, metadata_df),
        {
            "hourly_rows_read": F.sum("n_rows"),
            "metadata_rows_read": F.sum("n_matches"),
            "duplicates_removed": F.sum("n_rows") - F.sum("n_hours"),
            "rows_before_join": F.sum("n_hours"),
            "rows_unmatched": F.sum(when(col("n_matches") == 0, col("n_hours"))),
            "rows_after_join": F.sum("joined_rows"),
            "summary_rows": city_days_df.agg(count("*")).scalar(),
        },
    )


def audit_forecast_runs(responses_df: DataFrame) -> DataFrame:
    """Report whether stage one accepts each forecast run, and the valid responses lost if not."""
    failures_df = materialize(payloads.get_failed_forecasts(responses_df))
    response_counts_df = responses_df.groupBy("run_id").agg(
        count("*").alias("n_answers")
    )
    failure_stats_df = failures_df.groupBy(col("run").cast("long").alias("run_id")).agg(
        count("*").alias("n_failed"),
        min_by("reason", "response_id").alias("first_reason"),
    )
    is_accepted = col("n_failed").isNull()
    return response_counts_df.join(failure_stats_df, "run_id", "left").select(
        "run_id",
        is_accepted.alias("accepted"),
        "n_answers",
        coalesce("n_failed", lit(0)).alias("n_failed"),
        coalesce(col("n_answers") - col("n_failed"), lit(0)).alias("good_answers_lost"),
        "first_reason",
    )


def _count_join_rows_by_city(raw_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    hour_counts_df = (
        build_hour_bitmaps(fill_text(raw_df))
        .groupBy(col("ciudad").alias("city"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(bit_count("present")).alias("n_hours"),
        )
    )
    match_counts_df = metadata_df.groupBy(col("ciudad_nombre").alias("city")).agg(
        count("*").alias("n_matches")
    )
    joined_row_count = col("n_hours") * greatest("n_matches", lit(1))
    return (
        hour_counts_df.join(match_counts_df, "city", "full")
        .fillna(0)
        .withColumn("joined_rows", joined_row_count)
    )


def _aggregate_metrics(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    totals_df = df.agg(
        *[coalesce(expr, lit(0)).alias(name) for name, expr in metrics.items()]
    )
    return totals_df.unpivot([], list(metrics), "metric", "n")
