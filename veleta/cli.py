"""Command-line interface with one subcommand per job, for use from a shell or a scheduler."""

import argparse
import importlib
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from veleta.operators.summary import daily_report
from veleta.plans import backfill, extraction, incremental, maintenance, processing
from veleta.plans.polling import RUN_SIZE, Poll
from veleta.quality import audits, curation
from veleta.schemas import FORECAST_RESPONSES, LOCATIONS, MEASURES
from veleta.session import is_local, local_session
from veleta.sources.inputs import read_input
from veleta.sources.lake import BY_DATE, BY_DATE_AND_HOUR, Lake
from veleta.sources.services import DEFAULT_LOCATIONS, Services
from veleta.sources.table import FORMATS
from veleta.sources.transport import HttpTransport
from veleta.streaming import monitors, tables
from veleta.streaming.runner import MAX_BYTES_PER_TRIGGER, read_parquet_stream

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "quality",
    "reports",
    "spatial",
    "streaming",
    "models",
)

# Streaming jobs grouped by input: forecast responses or raw hourly records.
_RESPONSE_STREAMS = {
    "ingest": tables.start_ingest,
    "fetch-health": monitors.start_fetch_health,
}
_HOURLY_STREAMS = {
    "hours": tables.start_hours,
    "summary": tables.start_summary,
    "wind-alerts": monitors.start_wind_alerts,
    "feed-sessions": monitors.start_feed_sessions,
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"veleta.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status, which is 1 if a load rejected any run."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("veleta").setLevel(logging.INFO)
    return options.command(options) or 0


def _extract(options: argparse.Namespace) -> int:
    """Run stage one: fetch forecasts and geocodes for every location and load the raw tables."""
    lake = _open_lake(options)
    services = Services(options.forecast_url, options.geocoding_url, options.timezone)
    transport = HttpTransport(options.tasks, options.connections)
    poll = Poll(lake, services, options.date or services.today(), options.run_size)
    locations_df = _read_locations(lake.spark, options.locations)
    forecasts_df = poll.forecasts(locations_df, transport)
    geocodes_df = poll.geocodes(locations_df, transport)
    if not options.merge_metadata:
        return _load_responses(lake, forecasts_df, geocodes_df)
    load_result = extraction.load_hours(lake, forecasts_df)
    incremental.merge_metadata(lake, geocodes_df)
    return int(load_result.runs_refused > 0)


def _backfill(options: argparse.Namespace) -> None:
    """Refetch incomplete days for the given locations and append the missing hours."""
    lake = _open_lake(options)
    services = Services(options.forecast_url, timezone=options.timezone)
    transport = HttpTransport(options.tasks, options.connections)
    locations_df = _read_locations(lake.spark, options.locations)
    _write_or_show(backfill.backfill(lake, locations_df, transport, services), options)


def _load(options: argparse.Namespace) -> int:
    """Run stage one from recorded responses, without sending any requests."""
    lake = _open_lake(options)
    forecasts_df = read_input(lake.spark, options.data, "forecast_responses")
    return _load_responses(
        lake, forecasts_df, read_input(lake.spark, options.data, "geocode_responses")
    )


def _process(options: argparse.Namespace) -> None:
    """Run stage two: rebuild the processed hourly table and the daily summary."""
    job = processing.finish_rebuild if options.resume else processing.process
    job(_open_lake(options))


def _runs(options: argparse.Namespace) -> None:
    """Show stage two run metrics, such as nulls replaced and duplicates removed, newest first."""
    runs_df = _open_lake(options).processing_runs.read_or_empty()
    _write_or_show(runs_df.sort("run_no", ascending=False), options)


def _curate(options: argparse.Namespace) -> None:
    """Publish the quality-controlled hourly table."""
    curation.publish_curated_table(_open_lake(options))


def _retract(options: argparse.Namespace) -> None:
    """Remove raw hourly records extracted in a time range and repair the processed tables."""
    _write_or_show(
        maintenance.retract(_open_lake(options), options.start, options.end), options
    )


def _report(options: argparse.Namespace) -> None:
    """Show or save the daily report."""
    _write_or_show(daily_report(_open_lake(options).daily_summary.read()), options)


def _audit(options: argparse.Namespace) -> None:
    """Show how many missing values stage two fills and the row count after each step."""
    lake = _open_lake(options)
    raw_df = lake.raw_hours.read()
    audits.count_missing_values(raw_df).show(len(raw_df.columns) + 1, truncate=False)
    audits.compute_processing_counts(raw_df, lake.raw_metadata.read_or_empty()).show(
        truncate=False
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    lake = _open_lake(options)
    reads_responses = options.job in _RESPONSE_STREAMS
    schema = FORECAST_RESPONSES if reads_responses else lake.raw_hours.schema
    start_stream = (_RESPONSE_STREAMS | _HOURLY_STREAMS)[options.job]
    stream_df = read_parquet_stream(
        lake.spark, options.inbox, schema, options.batch_bytes
    )
    start_stream(lake, stream_df, every=options.every).awaitTermination()


def _compact(options: argparse.Namespace) -> None:
    """Drop superseded record versions from the raw hourly table."""
    maintenance.compact(_open_lake(options), options.dates)


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    _write_or_show(
        discover_queries()[options.name](_get_session(), options.data), options
    )


def _queries(_options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _get_session() -> SparkSession:
    # Under spark-submit, the master and all settings come from the submit configuration.
    if SparkSession.getActiveSession() or "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return local_session()


def _open_lake(options: argparse.Namespace) -> Lake:
    spark = _get_session()
    if not options.lake and not is_local(spark):
        raise SystemExit(
            "On a cluster, --lake must name a folder that every executor can reach"
        )
    return Lake(
        spark,
        options.lake or "data_lake",
        options.format,
        tuple(options.variables),
        raw_partitions=BY_DATE if options.raw_by_date else BY_DATE_AND_HOUR,
        processed_partitions=BY_DATE if options.processed_by_date else (),
    )


def _read_locations(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return spark.createDataFrame(DEFAULT_LOCATIONS, LOCATIONS)
    reader = spark.read.schema(LOCATIONS)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    return reader.parquet(path)


def _load_responses(lake: Lake, forecasts_df: DataFrame, geocodes_df: DataFrame) -> int:
    # Avoid `extraction.extract`: it also computes stats for both tables, which scans all history.
    results = [
        extraction.load_hours(lake, forecasts_df),
        extraction.load_metadata(lake, geocodes_df),
    ]
    return int(any(result.runs_refused for result in results))


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=60)


def _iso_date(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--lake", help="root folder or URI; on one machine, data_lake by default"
    )
    lake_parser.add_argument(
        "--format", default="parquet", choices=FORMATS, help="delta is untested"
    )
    lake_parser.add_argument(
        "--variables", nargs="+", default=MEASURES, help="hourly variables"
    )
    lake_parser.add_argument(
        "--raw-by-date", action="store_true", help="raw hours have no hour folders"
    )
    lake_parser.add_argument(
        "--processed-by-date", action="store_true", help="for cheap upserts"
    )

    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="folder of input tables, or a lake's root"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder to which all rows are written as Parquet"
    )
    output_parser.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    service_parser = argparse.ArgumentParser(add_help=False)
    service_parser.add_argument("--forecast-url", required=True)
    service_parser.add_argument(
        "--locations", help="CSV or Parquet with nombre, latitud and longitud"
    )
    service_parser.add_argument("--timezone", default=Services.timezone)
    service_parser.add_argument(
        "--tasks", type=int, help="tasks that send requests; default: one a core"
    )
    service_parser.add_argument(
        "--connections", type=int, default=4, help="open requests per task"
    )

    parser = argparse.ArgumentParser(
        prog="veleta", description="An hourly weather lake on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    extract_parser = add_command("extract", _extract, lake_parser, service_parser)
    extract_parser.add_argument("--geocoding-url", required=True)
    extract_parser.add_argument(
        "--date", type=_iso_date, help="the day to fetch; by default today"
    )
    extract_parser.add_argument(
        "--run-size", type=int, default=RUN_SIZE, help="locations loaded as one"
    )
    extract_parser.add_argument(
        "--merge-metadata", action="store_true", help="by name, not all or none"
    )
    add_command("backfill", _backfill, lake_parser, service_parser, output_parser)
    add_command("load", _load, lake_parser, data_parser)
    process_parser = add_command("process", _process, lake_parser)
    process_parser.add_argument(
        "--resume", action="store_true", help="only finish a stopped rebuild"
    )
    add_command("runs", _runs, lake_parser, output_parser)
    add_command("curate", _curate, lake_parser)
    retract_parser = add_command("retract", _retract, lake_parser, output_parser)
    retract_parser.add_argument(
        "start", type=datetime.fromisoformat, help="first extraction time to go"
    )
    retract_parser.add_argument(
        "end", type=datetime.fromisoformat, help="first extraction time to stay"
    )
    add_command("report", _report, lake_parser, output_parser)
    add_command("audit", _audit, lake_parser)
    stream_parser = add_command("stream", _stream, lake_parser)
    stream_parser.add_argument("job", choices=_RESPONSE_STREAMS | _HOURLY_STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder of forecast answers or raw hours"
    )
    stream_parser.add_argument(
        "--every", help='such as "5 minutes"; without it, stop when caught up'
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BYTES_PER_TRIGGER,
        help="most input per batch",
    )
    compact_parser = add_command("compact", _compact, lake_parser)
    compact_parser.add_argument(
        "--dates", nargs="+", type=_iso_date, help="by default all"
    )
    query_parser = add_command("query", _query, data_parser, output_parser)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    add_command("queries", _queries)
    return parser
