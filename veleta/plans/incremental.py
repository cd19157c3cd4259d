"""Incremental table updates whose cost scales with the batch rather than the full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from veleta.operators import payloads
from veleta.operators.cleaning import clean
from veleta.operators.enrichment import exact_hours, processed_hours
from veleta.operators.summary import summarize_days
from veleta.operators.versions import first_row, get_latest_metadata
from veleta.plans.filing import import_hours
from veleta.plans.footprint import footprint
from veleta.schemas import DAY_KEY, EXTRACTED_AT, HOUR_KEY
from veleta.sources.lake import Lake
from veleta.sources.scratch import cached, materialize


def merge_hours(lake: Lake, batch_df: DataFrame, metadata_df: DataFrame) -> None:
    """Upsert a raw batch into the processed hourly table, without reading the raw history.

    An existing hour is replaced only by a strictly later extraction, so the merge is idempotent.
    """
    incoming_df = exact_hours(batch_df, metadata_df).withColumn("_is_new", lit(True))
    # An hour has one row per metadata match, so use rank to keep or drop those rows together.
    rank = F.rank().over(
        Window.partitionBy(*HOUR_KEY).orderBy(desc(EXTRACTED_AT), "_is_new")
    )

    def upsert(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("_is_new", lit(False)).unionByName(
            incoming_df
        )
        return (
            combined_df.withColumn("_rank", rank)
            .filter(col("_rank") == 1)
            .drop("_rank", "_is_new")
        )

    with footprint(lake, batch_df) as affected:
        affected.update(lake.exact_hours, upsert)


def refresh_daily_summary(
    lake: Lake, batch_df: DataFrame, metadata_df: DataFrame
) -> DataFrame:
    """Append a raw batch and recompute the summary for the affected city-days only.

    Returns those city-days with their `change`: "inserted" or "recomputed".
    """
    import_hours(lake, batch_df)
    summary_table = lake.daily_summary
    keys = list(DAY_KEY)
    summary_table.recover()
    with footprint(lake, batch_df) as affected:
        existing_df = summary_table.read_dates(affected.dates)
        existing_keys_df = existing_df.select(*keys, lit("recomputed").alias("change"))
        batch_keys_df = clean(batch_df).select(*keys).distinct()
        changes_df = materialize(
            batch_keys_df.join(existing_keys_df, keys, "left").fillna(
                {"change": "inserted"}
            )
        )
        recomputed_df = summarize_days(
            affected.within(processed_hours(affected.raw_versions(), metadata_df))
        )
        affected.update(summary_table, lambda _existing_df: recomputed_df)
    return changes_df


def merge_metadata(lake: Lake, responses_df: DataFrame) -> DataFrame:
    """Upsert each city's latest matched geocoding response into the metadata, one row per name.

    Unlike a full refresh, this never removes a city, even if its response is invalid or empty.
    Returns the city names that changed, with their `change`: "inserted" or "updated".
    """
    table, key = lake.raw_metadata, "ciudad_nombre"
    order = [desc("fetched_at"), desc("response_id")]
    latest_df = payloads.to_metadata_rows(
        first_row(payloads.matched(responses_df), ["nombre"], order)
    )

    table.recover()
    with cached(get_latest_metadata(table.read_or_empty())) as existing_df:
        existing_extracted_at = col("_known_since")
        change_type = when(existing_extracted_at.isNull(), "inserted").when(
            col(EXTRACTED_AT) > existing_extracted_at, "updated"
        )
        changes_df = materialize(
            latest_df.filter(col(key).isNotNull())
            .join(
                existing_df.select(key, col(EXTRACTED_AT).alias("_known_since")),
                key,
                "left",
            )
            .select(*table.schema.names, change_type.alias("change"))
            .filter(col("change").isNotNull())
        )
        table.rewrite(
            existing_df.join(changes_df, key, "left_anti").unionByName(
                changes_df.drop("change")
            )
        )
    return changes_df.select(key, "change")


def with_change_type(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the `change` that an update reported for each row, defaulting to "kept"."""
    return df.join(changes_df, list(keys), "left").fillna({"change": "kept"})
