"""Operators on hourly time series with one row per `ciudad` and epoch `hour`.

No window here spans a city's full hourly history. The time axis is partitioned into blocks that
are processed independently, and only rows at block boundaries are combined afterwards.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    forall,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from veleta.functions.clock import (
    HOURS_PER_DAY,
    extract_date,
    to_epoch_day,
    epoch_hour_to_day,
    hour_of_day,
)

# About twelve weeks: long enough that a day of overlap adds little overhead.
BLOCK_HOURS = 2048


def with_window_columns(
    df: DataFrame,
    *steps: Callable[[WindowSpec], Mapping[str, Column]],
    behind: int = 0,
    ahead: int = 0,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Add window columns that together look at most `behind` hours back and `ahead` hours forward.

    Each step receives the city's window, ordered by hour, and may use columns added by earlier
    steps. Rows near a block boundary are replicated into the neighboring block as context, and the
    copies are dropped afterwards.
    """
    hour = col("hour")
    target_blocks = sequence(
        _block(hour - ahead, block_hours), _block(hour + behind, block_hours)
    )
    window = Window.partitionBy("ciudad", "_block").orderBy(hour)
    df = df.withColumn("_block", explode(target_blocks))
    for step in steps:
        df = df.withColumns(dict(step(window)))
    return df.filter(col("_block") == _block(hour, block_hours)).drop("_block")


def value_at_offset(value: Column | str, offset: int, window: WindowSpec) -> Column:
    """Return the value exactly `offset` away on the window's sort key, or null if no row is there."""
    return F.max(value).over(window.rangeBetween(offset, offset))


def unbounded_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window over a whole group, ordered to make floating-point sums deterministic."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_next_reading(
    df: DataFrame, value_col: str, block_hours: int = BLOCK_HOURS
) -> DataFrame:
    """Add a `next` struct with the `hour` and `value_col` of the city's next row, across any gap."""
    reading = struct("hour", value_col)
    block_window = Window.partitionBy(
        "ciudad", _block(col("hour"), block_hours)
    ).orderBy("hour")
    flagged_df = df.withColumns(
        {
            "next": lead(reading).over(block_window),
            "_opens_block": row_number().over(block_window) == 1,
        }
    )
    is_last_in_block = col("next").isNull()
    boundary_df = (
        flagged_df.filter(col("_opens_block") | is_last_in_block)
        .withColumn(
            "_beyond", lead(reading).over(Window.partitionBy("ciudad").orderBy("hour"))
        )
        .filter(is_last_in_block)
        .select(*df.columns, col("_beyond").alias("next"))
    )
    return (
        flagged_df.filter(~is_last_in_block)
        .drop("_opens_block")
        .unionByName(boundary_df)
    )


def explode_hour_range(
    df: DataFrame,
    first_hour: Column,
    last_hour: Column,
    output_col: str,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Explode each row over an inclusive range of hours, in blocks to avoid one large array."""
    start = col("_start")
    return (
        df.withColumn(
            "_start", explode(sequence(first_hour, last_hour, lit(block_hours)))
        )
        .withColumn(
            output_col,
            explode(sequence(start, least(start + block_hours - 1, last_hour))),
        )
        .drop("_start")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str] = ("ciudad",),
    totals: Mapping[str, Callable[[str], Column]] | None = None,
    max_step: int = 1,
    min_hours: int = 1,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Group each key's consecutive rows at most `max_step` hours apart into runs (gaps and islands).

    Returns the keys, `first_hour`, `last_hour` and `n_hours` (the row count) for runs of at least
    `min_hours` rows. `totals` maps additional columns to aggregate functions that can be reapplied
    to their own partial results, such as `F.sum` or `F.max`.
    """
    totals = {
        "first_hour": F.min,
        "last_hour": F.max,
        "n_hours": F.sum,
        **(totals or {}),
    }
    first_hour = col("first_hour")
    last_hour = col("last_hour")
    block = col("_block")

    def merge_adjacent_intervals(intervals_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys, block).orderBy(first_hour)
        is_new_run = first_hour - lag(last_hour).over(window) > max_step
        return (
            intervals_df.withColumn("_run", count_if(is_new_run).over(window))
            .groupBy(*keys, block, "_run")
            .agg(*[agg_fn(name).alias(name) for name, agg_fn in totals.items()])
        )

    hour = col("hour")
    hourly_intervals_df = df.withColumns(
        {
            "first_hour": hour,
            "last_hour": hour,
            "n_hours": lit(1),
            "_block": _block(hour, block_hours),
        }
    )
    meets_min_hours = col("n_hours") >= min_hours
    is_interior = _block(first_hour - max_step, block_hours) == _block(
        last_hour + max_step, block_hours
    )
    # Runs that may cross a block boundary (at most two per block) are merged under a null block.
    partial_runs_df = (
        merge_adjacent_intervals(hourly_intervals_df)
        .filter(meets_min_hours | ~is_interior)
        .withColumn("_block", when(is_interior, block))
    )
    return (
        merge_adjacent_intervals(partial_runs_df)
        .filter(meets_min_hours)
        .drop("_block", "_run")
    )


def build_hourly_array(sql_template: str) -> Column:
    """Build an array by evaluating a SQL template for each `{hour}` of the day."""
    elements = [sql_template.format(hour=hour) for hour in range(HOURS_PER_DAY)]
    return expr(f"array({', '.join(elements)})")


def build_daily_curves(readings_df: DataFrame, measure: str) -> DataFrame:
    """Pivot readings into a 24-value `curve` per `ciudad` and `day`, with nulls for missing hours."""
    day = epoch_hour_to_day(col("hour")).alias("day")
    slot = hour_of_day(col("hour")).alias("slot")
    # A day's latest readings are colocated in one partition, so only whole days are shuffled.
    return (
        readings_df.select("ciudad", day, slot, col(measure).alias("value"))
        .groupBy("ciudad", "day")
        .agg(
            build_hourly_array("max(if(slot = {hour}, value, null))").alias("curve"),
            count("value").alias("n_hours"),
        )
    )


def get_complete_curves(readings_df: DataFrame, measure: str) -> DataFrame:
    """Return the daily curves that have a value for every hour."""
    is_complete = forall("curve", lambda value: value.isNotNull())
    return build_daily_curves(readings_df, measure).filter(is_complete).drop("n_hours")


def build_hour_bitmaps(raw_df: DataFrame, *keys: str) -> DataFrame:
    """Build a bitmap of the hours present per `ciudad`, `day` and `keys`, without deduplicating.

    `present` has one bit per hour and `n_rows` counts all versions. Bitmaps are partially
    aggregated before the shuffle, so each task sends only one row per group.
    """
    bitmap = bit_or(expr("shiftleft(1, cast(substring(time, 12, 2) as int))"))
    return (
        raw_df.groupBy("ciudad", extract_date("time").alias("day"), *keys)
        .agg(bitmap.alias("present"), count("*").alias("n_rows"))
        .withColumn("day", to_epoch_day(col("day")))
    )


def _block(hour: Column, block_hours: int) -> Column:
    return floor(hour / block_hours)
