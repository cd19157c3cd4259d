"""Streaming jobs that incrementally update the lake's main tables.

Revisions can arrive arbitrarily late, so no watermark could finalize a day and a state store would
have to retain the full history. The tables themselves serve as state instead: each batch reads only
the affected dates and rewrites only the files containing its cities. This requires configuring the
lake with `processed_partitions=BY_DATE`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from veleta.operators import payloads
from veleta.operators.cleaning import clean, format_time, parse_time
from veleta.operators.enrichment import build_processed_hours, with_exact_values
from veleta.operators.versions import reduce_hours_colocated
from veleta.plans.footprint import Footprint, footprint
from veleta.plans.resumable import INGEST_BATCH_NOTE, INGEST_STREAM, store_answers
from veleta.schemas import EXACT_COLUMNS, HOUR_KEY
from veleta.sources import files
from veleta.sources.lake import Lake
from veleta.sources.scratch import cached
from veleta.streaming.runner import start


def start_ingest(
    lake: Lake, answers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the hourly rows of incoming forecast responses to the raw table exactly once.

    A stream cannot wait for the rest of a run, so invalid responses are quarantined individually.
    """
    # Only the first batch after startup can have been partially written by a previous attempt.
    may_be_retry = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_retry
        files.write_marker(lake.spark, lake.path(INGEST_BATCH_NOTE), str(batch_id))
        with cached(
            payloads.validate_forecasts(batch_df, lake.variables)
        ) as validated_df:
            valid_df = validated_df.filter(col("reason").isNull())
            store_answers(
                lake,
                valid_df,
                payloads.build_forecast_failure_report(validated_df),
                may_be_retry,
            )
        may_be_retry = False

    return start(answers, lake, INGEST_STREAM, process_batch, every)


def start_hours(
    lake: Lake,
    raw: DataFrame,
    metadata: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Update the processed hourly table to match a full rebuild from all raw rows seen so far."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with footprint(lake, batch_df) as affected:
            _merge_versions(lake, batch_df, affected, metadata)

    return start(raw, lake, "hours", process_batch, every)


def start_summary(
    lake: Lake,
    raw: DataFrame,
    metadata: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Update both processed tables. Run this instead of `start_hours`, not alongside it.

    A revision can lower a maximum, so summaries of affected days are recomputed from hourly rows.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with footprint(lake, batch_df) as affected:
            _merge_versions(lake, batch_df, affected, metadata)
            affected.summarize_again()

    return start(raw, lake, "summary", process_batch, every)


def _merge_versions(
    lake: Lake, raw: DataFrame, affected: Footprint, metadata: DataFrame | None
) -> None:
    """Merge raw rows into the hourly table using the same deduplication rules as a full rebuild.

    A rebuild compares humidity and weather code before truncating them, so their exact values are
    stored in internal columns. This makes the merge idempotent and independent of arrival order.
    If `metadata` is None, it is reloaded from the lake per batch, since a refresh replaces its files.
    """
    metadata = lake.raw_metadata.read_or_empty() if metadata is None else metadata
    exact_exprs = {
        name: coalesce(exact_col, name) for name, exact_col in EXACT_COLUMNS.items()
    }
    incoming_df = format_time(parse_time(clean(raw)))

    def merge_hours(existing_df: DataFrame) -> DataFrame:
        restored_df = existing_df.withColumns(exact_exprs).select(*incoming_df.columns)
        latest_df = reduce_hours_colocated(
            incoming_df.unionByName(restored_df), HOUR_KEY
        )
        return build_processed_hours(with_exact_values(latest_df), metadata)

    affected.update(lake.exact_hours, merge_hours)
