"""Streaming monitors for wind alerts, service health and polling outages.

None uses a watermark, because late data must never be dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    timestamp_diff,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from veleta.functions.clock import (
    extract_date,
    hour_number,
    hour_text,
    parse_timestamp_ntz,
)
from veleta.functions.weather import is_wind_alert
from veleta.operators.payloads import HTTP_OK
from veleta.schemas import BOOLEAN, DOUBLE, EXTRACTED_AT, LONG, TEXT, WIND, struct
from veleta.sources.lake import BY_DATE, Lake
from veleta.sources.scratch import cached
from veleta.sources.table import Table, collect_distinct_dates
from veleta.streaming.runner import with_isolated_session, start

HTTP_TOO_MANY_REQUESTS = 429

_WIND_HOUR_FIELDS = dict(
    ciudad=TEXT, time=TEXT, raised_at=TEXT, peak_kmh=DOUBLE, checked_at=TEXT
)
_WIND_CHECKS = struct(**_WIND_HOUR_FIELDS, confirmed_at=TEXT, fecha=TEXT)
WIND_ALERTS = struct(**_WIND_HOUR_FIELDS, active=BOOLEAN, fecha=TEXT)

FETCH_HEALTH = struct(
    window_start=TEXT,
    n_answers=LONG,
    n_failed=LONG,
    n_limited=LONG,
    n_timeouts=LONG,
    failure_rate=DOUBLE,
)

FEED_SESSIONS = struct(
    ciudad=TEXT, first_extraction=TEXT, last_extraction=TEXT, n_rows=LONG
)


def wind_alerts_table(lake: Lake) -> Table:
    """Return the table of city-hours for which any extraction reported a wind alert."""
    return lake.table("monitors/wind_alerts", WIND_ALERTS, BY_DATE, city="ciudad")


def fetch_health_table(lake: Lake) -> Table:
    """Return the table of failed request counts per sliding window."""
    return lake.table("monitors/fetch_health", FETCH_HEALTH)


def feed_sessions_table(lake: Lake) -> Table:
    """Return the table of uninterrupted polling sessions per city."""
    return lake.table("monitors/feed_sessions", FEED_SESSIONS, city="ciudad")


def start_wind_alerts(
    lake: Lake, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the wind alerts table; an alert is `active` while its latest extraction confirms it.

    A retraction can arrive before its alert, so hours without an alert are tracked too. The state
    is a date-partitioned table of min/max aggregates, which makes reprocessing a batch idempotent.
    """
    state_table = lake.table("state/wind_checks", _WIND_CHECKS, BY_DATE, city="ciudad")

    def aggregate_checks(df: DataFrame) -> DataFrame:
        return df.groupBy("ciudad", "time", "fecha").agg(
            F.min("raised_at").alias("raised_at"),
            *[
                F.max(name).alias(name)
                for name in ("peak_kmh", "checked_at", "confirmed_at")
            ],
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.select("ciudad", "fecha").distinct()) as keys_df:
            dates = collect_distinct_dates(keys_df)
            state_table.upsert(
                keys_df, lambda df: aggregate_checks(df.unionByName(batch_df)), dates
            )
            raised_df = state_table.read_dates(dates).filter(
                col("raised_at").isNotNull()
            )
            alerts_df = raised_df.join(keys_df, keys_df.columns, "left_semi")
            is_active = col("confirmed_at") == col("checked_at")
            updates_df = alerts_df.withColumn("active", is_active).drop("confirmed_at")
            wind_alerts_table(lake).upsert(
                keys_df, lambda _existing_df: updates_df, dates
            )

    alerted_at = when(is_wind_alert(WIND), col(EXTRACTED_AT))
    observations = raw.filter(col("ciudad").isNotNull()).select(
        "ciudad",
        "time",
        extract_date("time").alias("fecha"),
        alerted_at.alias("raised_at"),
        alerted_at.alias("confirmed_at"),
        when(is_wind_alert(WIND), col(WIND)).alias("peak_kmh"),
        col(EXTRACTED_AT).alias("checked_at"),
    )
    return start(observations, lake, "wind_alerts", process_batch, every)


def start_fetch_health(
    lake: Lake, answers: DataFrame, every: str | None = None, window_hours: int = 6
) -> StreamingQuery:
    """Count failures, rate-limited requests and timeouts over windows that slide by one hour.

    The state holds one row per calendar hour, regardless of the number of responses.
    """
    status = col("status")
    hour = hour_number("fetched_at")
    windowed_df = (
        answers.select(
            status, explode(sequence(hour - window_hours + 1, hour)).alias("start")
        )
        .groupBy("start")
        .agg(
            hour_text(col("start")).alias("window_start"),
            count("*").alias("n_answers"),
            count_if(~status.eqNullSafe(HTTP_OK)).alias("n_failed"),
            count_if(status == HTTP_TOO_MANY_REQUESTS).alias("n_limited"),
            count_if(status.isNull()).alias("n_timeouts"),
        )
        .withColumn("failure_rate", col("n_failed") / col("n_answers"))
        .drop("start")
    )
    # The state is small, so use few shuffle partitions: each adds a state store and checkpoint files.
    isolated_df = with_isolated_session(
        windowed_df, {"spark.sql.shuffle.partitions": "4"}
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        fetch_health_table(lake).overwrite(batch_df)

    return start(isolated_df, lake, "fetch_health", process_batch, every, "complete")


def start_feed_sessions(
    lake: Lake,
    raw: DataFrame,
    every: str | None = None,
    outage: timedelta = timedelta(hours=36),
) -> StreamingQuery:
    """Sessionize each city's polls, starting a new session after a gap of at least `outage`.

    Each batch is merged with the existing sessions of its own cities only, so a late row can merge
    two sessions. Sessions record the last batch ID applied, which makes reprocessing idempotent.
    """
    table = feed_sessions_table(lake).with_columns(_batch_id=LONG)
    outage_micros = outage // timedelta(microseconds=1)

    def to_micros(col_name: str) -> Column:
        epoch = parse_timestamp_ntz(lit("1970-01-01"))
        return timestamp_diff("MICROSECOND", epoch, parse_timestamp_ntz(col(col_name)))

    def merge_intervals(df: DataFrame, group_key: Column) -> DataFrame:
        grouped = df.withColumn("together", group_key).groupBy("ciudad", "together")
        return grouped.agg(
            F.min("first_extraction").alias("first_extraction"),
            F.max("last_extraction").alias("last_extraction"),
            F.sum("n_rows").alias("n_rows"),
        ).drop("together")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_sessions(existing_df: DataFrame) -> DataFrame:
            new_df = intervals_df.join(
                existing_df.filter(col("_batch_id") >= batch_id), "ciudad", "left_anti"
            )
            combined_df = existing_df.drop("_batch_id").unionByName(new_df)
            city_window = Window.partitionBy("ciudad").orderBy("first_extraction")
            preceding_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
            gap_micros = to_micros("first_extraction") - F.max(
                to_micros("last_extraction")
            ).over(preceding_window)
            flagged_df = combined_df.withColumn("opens", gap_micros >= outage_micros)
            sessions_df = merge_intervals(
                flagged_df, count_if("opens").over(city_window)
            )
            return sessions_df.withColumn("_batch_id", lit(batch_id).cast("long"))

        polls = batch_df.groupBy("ciudad", EXTRACTED_AT).agg(count("*").alias("n_rows"))
        poll_intervals = polls.withColumns(
            {
                "first_extraction": col(EXTRACTED_AT),
                "last_extraction": col(EXTRACTED_AT),
            }
        )
        # Pre-aggregate by tumbling windows of length `outage`: polls in one window always share a session.
        with cached(
            merge_intervals(
                poll_intervals, floor(to_micros(EXTRACTED_AT) / outage_micros)
            )
        ) as intervals_df:
            table.upsert(intervals_df.select("ciudad"), merge_sessions)

    return start(
        raw.filter(col("ciudad").isNotNull()),
        lake,
        "feed_sessions",
        process_batch,
        every,
    )
