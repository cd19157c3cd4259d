"""Deduplication of versioned rows. Every extraction adds a version, so any key may have many."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    desc,
    get,
    lit,
    overlay,
    struct,
    substr,
    when,
)

from veleta.functions.clock import (
    HOURS_PER_DAY,
    extract_date,
    epoch_hour_to_day,
    hour_number,
    hour_of_day,
    extract_hour,
    zero_pad,
)
from veleta.operators.cleaning import nans_as_nulls
from veleta.schemas import EXTRACTED_AT
from veleta.sources.splits import with_scaled_shuffle_partitions


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first `count` rows per key, numbered from 1 in the column `rank`.

    Spark applies the limit both before and after the shuffle, so even a heavily skewed key sends
    only `count` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= count)


def first_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def keep_latest(
    rows: DataFrame, keys: Sequence[str], version: str = EXTRACTED_AT
) -> DataFrame:
    """Return the latest row per key, breaking ties on the other columns (descending, nulls last).

    The ordering is total, so the result does not depend on row order or partitioning.
    """
    tiebreak_cols = [name for name in rows.columns if name not in (*keys, version)]
    return first_row(rows, keys, [desc(name) for name in (version, *tiebreak_cols)])


def keep_latest_summing(
    rows: DataFrame, keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Deduplicate like `keep_latest`, but sum the `amounts` columns over all versions of each key."""
    tiebreak_cols = [
        name for name in rows.columns if name not in (*keys, *amounts, EXTRACTED_AT)
    ]
    latest = F.max(struct(EXTRACTED_AT, *tiebreak_cols)).alias("_latest")
    aggregated_df = rows.groupBy(*keys).agg(
        latest, *[F.sum(name).alias(name) for name in amounts]
    )
    return aggregated_df.select("*", "_latest.*").select(*rows.columns)


def reduce_hours_colocated(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame, Sequence[str]], DataFrame] = keep_latest,
) -> DataFrame:
    """Apply `reduce_fn(rows, keys)`, colocating each day's rows in one partition.

    The last key must be an ISO timestamp string. A city's rows for one day share most of their
    values, so colocating them greatly improves shuffle and file compression, and lets a later
    grouping by day aggregate before its own shuffle. `reduce_fn` receives `fecha` and `hora`
    encoded, with the full value included only where it differs from the timestamp's date or hour.
    """
    time_col = keys[-1]
    hour = extract_hour(time_col).try_cast("int")
    is_valid_hour = hour.between(0, HOURS_PER_DAY - 1) & (
        zero_pad(hour) == extract_hour(time_col)
    )
    slot = when(is_valid_hour, hour)

    def replace_hour(digits: Column) -> Column:
        # Strings without a valid two-digit hour have a null slot and are compared unchanged.
        return when(col("_slot").isNull(), col(time_col)).otherwise(
            overlay(time_col, digits, 12)
        )

    partition_exprs = {"fecha": extract_date(time_col), "hora": extract_hour(time_col)}
    defaults = {
        name: expr
        for name, expr in partition_exprs.items()
        if (name, "string") in rows.dtypes
    }
    encoded_df = (
        with_scaled_shuffle_partitions(rows)
        .withColumns(
            {
                name: _encode_relative_to_default(name, expr)
                for name, expr in defaults.items()
            }
        )
        .withColumn("_slot", _encode_hour_key(slot))
        .withColumn(time_col, replace_hour(lit("00")))
    )
    return (
        reduce_fn(encoded_df, (*keys, "_slot"))
        .withColumn(time_col, replace_hour(zero_pad(_decode_hour_key("_slot"))))
        .withColumns(
            {
                name: _decode_relative_to_default(name, expr)
                for name, expr in defaults.items()
            }
        )
        .drop("_slot")
    )


def _encode_relative_to_default(name: str, default: Column) -> Column:
    """Encode a string as "=" if it equals `default`, else prefix "<" or ">" to preserve sort order."""
    value = col(name)
    prefix = when(value < default, "<").otherwise(">")
    return when(value == default, "=").otherwise(concat(prefix, value))


def _decode_relative_to_default(name: str, default: Column) -> Column:
    return when(col(name) == "=", default).otherwise(substr(name, lit(2)))


def _encode_hour_key(hour: Column) -> Column:
    """Encode the hour of day as a key that is distinct per hour but hashes to the same partition.

    The key is an array with one value at the hour's index and nulls elsewhere, which Spark's hash
    skips. Its fixed length gives a day's rows the same layout, so they compress well. Repartitioning
    by the other keys would also colocate rows, but would shuffle every version of a hot key.
    """
    hours = range(HOURS_PER_DAY)
    keys = [
        ", ".join("false" if index == key_hour else "null" for index in hours)
        for key_hour in hours
    ]
    return get(array(*[F.expr(f"array({key})") for key in keys]), hour)


def _decode_hour_key(key: str) -> Column:
    return array_position(key, False) - 1


def select_city_versions(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Select raw rows with a non-null city, pruned to the columns needed to deduplicate `columns`.

    Ties are broken in schema order, so columns after the last requested one cannot affect the
    result and are never read. The time is converted to an epoch `hour`, and NaN to null.
    """
    value_cols = [
        name for name in raw_df.columns if name not in ("ciudad", "time", EXTRACTED_AT)
    ]
    tiebreak_cols = value_cols[: max(map(value_cols.index, columns)) + 1]
    with_city_df = raw_df.filter(col("ciudad").isNotNull())
    hour = hour_number("time").alias("hour")
    return nans_as_nulls(
        with_city_df.select("ciudad", hour, EXTRACTED_AT, *tiebreak_cols)
    )


def get_latest_readings(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest reading for each non-null city and hour, without filling missing values.

    Returns `ciudad`, the epoch `hour` and `columns`. However often a city was polled, it has at
    most 24 rows per day, and as in `reduce_hours_colocated` these stay in one partition.
    """
    time_keys = {
        "_day": epoch_hour_to_day(col("hour")),
        "_slot": _encode_hour_key(hour_of_day(col("hour"))),
    }
    encoded_df = (
        select_city_versions(with_scaled_shuffle_partitions(raw_df), *columns)
        .withColumns(time_keys)
        .drop("hour")
    )
    hour = col("_day") * HOURS_PER_DAY + _decode_hour_key("_slot")
    return keep_latest(encoded_df, ("ciudad", *time_keys)).select(
        "ciudad", hour.alias("hour"), *columns
    )


def measured(raw_df: DataFrame, measure: str, *columns: str) -> DataFrame:
    """Return the latest readings of `measure` and any extra `columns` where `measure` is not null."""
    return get_latest_readings(raw_df, measure, *columns).filter(
        col(measure).isNotNull()
    )


def get_latest_metadata(metadata_df: DataFrame) -> DataFrame:
    """Return the latest metadata row per city name, with NaN replaced by null."""
    return keep_latest(nans_as_nulls(metadata_df), ("ciudad_nombre",))
