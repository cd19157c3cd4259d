"""Test the optimizations that keep shuffle, spill and write volume proportional to input size."""

import re
import uuid
from collections.abc import Callable
from itertools import combinations, product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, size, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from tests import support
from tests.support import make_df, make_raw_df, raw_row, rows_of, make_isolated_session
from veleta import Lake
from veleta.models import queries as models
from veleta.models.prediction import LinearScore, TemperatureModel
from veleta.operators import enrichment, screening, series, versions
from veleta.operators.sql import DAILY_SUMMARY
from veleta.plans import queries as jobs
from veleta.schemas import PROCESSED_HOURS, RAW_METADATA, TEMPERATURE
from veleta.sources import files, splits
from veleta.sources.inputs import read_hours, read_metadata
from veleta.sources.table import Table
from veleta.streaming import runner, tables

NUM_CITIES = 400
NUM_HOURLY_ROWS = NUM_CITIES * 72
MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@pytest.fixture
def raw(spark) -> DataFrame:
    """Return three days of rows for six cities, with AQE partition coalescing disabled."""
    session = make_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    celsius = [float(hour % 17) for hour in range(72)]
    rows = [
        row
        for city in "ABCDEF"
        for row in support.make_series_rows(city, celsius=celsius)
    ]
    return make_raw_df(session, rows)


def assert_partitioned_by(df: DataFrame, *keys) -> None:
    assignments = set(map(tuple, df.select(spark_partition_id(), *keys).collect()))
    assert len(assignments) == len({row[1:] for row in assignments})
    assert len({row[0] for row in assignments}) > 1


@pytest.mark.parametrize(
    "build", [enrichment.tallied_hours, enrichment.processed_hours]
)
def test_enrichment_is_partitioned_by_city_and_date(raw, build):
    assert_partitioned_by(
        build(raw, make_df(raw.sparkSession, [], RAW_METADATA)), "city", "fecha"
    )


def test_deduplicates_on_exact_timestamp_string(spark):
    # Synthetic timestamps, including deliberately malformed ones.
    suffixes = [
        "T00:00",
        "T05:00",
        "T05:30",
        " 05:00",
        "T5",
        "T+5:00",
        "T-5:00",
        "T 5:00",
        "T99",
        "",
    ]
    rows = [
        raw_row(city, f"2024-07-01{suffix}")
        for city in ("A", None)
        for suffix in suffixes
    ]
    raw = make_raw_df(spark, [*rows, *rows, (None, *rows[0][1:])])
    keys = ("ciudad", "time")
    assert rows_of(versions.reduce_hours_colocated(raw, keys)) == rows_of(
        versions.keep_latest(raw, keys)
    )


def test_batch_read_uses_small_splits_in_callers_session(raw, tmp_path, monkeypatch):
    monkeypatch.setattr(splits, "SPLIT_BYTES", 512)
    spark = raw.sparkSession
    original_conf = spark.conf.getAll
    table = Lake(spark, str(tmp_path), raw_partitions=()).raw_hours
    table.append(raw)
    stored_bytes = sum(path.stat().st_size for path in support.list_data_files(table))
    for df in (table.read(), read_hours(spark, str(tmp_path))):
        assert df.sparkSession is spark
        assert df.rdd.getNumPartitions() >= stored_bytes // 512
        assert rows_of(df) == rows_of(raw)
    assert spark.conf.getAll == original_conf
    assert all(".zstd." in path.name for path in support.list_data_files(table))


def test_streaming_read_uses_small_splits(raw, tmp_path, monkeypatch):
    monkeypatch.setattr(splits, "SPLIT_BYTES", 256)
    spark = raw.sparkSession
    input_dir = str(tmp_path / "inbox")
    batches = []
    raw.coalesce(1).write.parquet(input_dir)
    stream_df = runner.read_parquet_stream(spark, input_dir, raw.schema)
    assert stream_df.sparkSession is spark

    def record_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batches.append((batch_df.count(), batch_df.rdd.getNumPartitions() > 8))

    runner.start(
        stream_df, Lake(spark, str(tmp_path / "lake")), "splits", record_batch
    ).awaitTermination()
    assert batches == [(raw.count(), True)]


@pytest.mark.parametrize(("words", "most"), [(1, 2000), (screening.FILTER_WORDS, 105)])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words, most):
    monkeypatch.setattr(screening, "FILTER_WORDS", words)
    df = spark.range(2000)
    keys_df = spark.range(0, 2000, 20)
    candidates, unmatched = map(rows_of, screening.split_by_bloom_filter(df, keys_df))
    assert sorted(candidates + unmatched) == rows_of(df)
    assert set(rows_of(keys_df)) <= set(candidates) and len(candidates) <= most


def test_upsert_copies_unmatched_rows_of_full_files_without_shuffle(
    raw, tmp_path, monkeypatch
):
    spark = raw.sparkSession
    shuffled_counts = []
    original_save = Table._save
    table = Lake(spark, str(tmp_path / "a lake"), raw_partitions=("fecha",)).raw_hours
    table.append(raw.filter("hora > '00'"))
    min_file_bytes = min(path.stat().st_size for path in support.list_data_files(table))
    table.append(raw.filter("hora = '00'"))

    def save_spy(self, df, *args):
        shuffled_counts.append(df.count())
        return original_save(self, df, *args)

    monkeypatch.setattr("veleta.sources.table.FULL_FILE_BYTES", min_file_bytes)
    monkeypatch.setattr(Table, "_save", save_spy)
    keys_df = make_df(spark, [("B", "2024-07-02")], "ciudad string, fecha string")
    assert (
        table.upsert(keys_df, lambda matched_df: matched_df.filter("hora < '10'"))
        == 5 * 24 + 10
    )
    delete_predicate = "ciudad = 'B' AND fecha = '2024-07-02' AND hora >= '10'"
    assert rows_of(table.read()) == rows_of(raw.filter(f"NOT ({delete_predicate})"))
    assert shuffled_counts == [10 + 5]


def test_readings_are_partitioned_by_city_and_date(raw):
    assert_partitioned_by(
        versions.measured(raw, TEMPERATURE), "ciudad", expr("hour div 24")
    )


def test_daily_curves_are_partially_aggregated_before_shuffle(raw):
    plan = support.plan_of(
        series.build_daily_curves(versions.measured(raw, TEMPERATURE), TEMPERATURE)
    )
    assert "partial_max" in re.search(r"Exchange hashpartitioning.*\n(.*)", plan)[1]


def test_append_writes_each_date_in_one_task_with_one_file_per_hour(raw, tmp_path):
    table = Lake(raw.sparkSession, str(tmp_path)).raw_hours
    table.append(raw)
    paths = support.list_data_files(table)
    assert len(paths) == 72
    assert (
        len({(path.parent.parent.name, path.name.split("-")[1]) for path in paths}) == 3
    )


def test_temperature_features_shuffle_latest_readings_once(raw):
    model = TemperatureModel(LinearScore(0.0, {"departure_late": 1.0}))
    assert support.plan_of(model.predict(raw, "2024-07-02")).count("Exchange") == 2


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    """Write three days of history for many cities, with one version of each hourly record."""
    rows = []
    for city in range(NUM_CITIES):
        celsius = [(city * 31 + hour) ** 2 % 397 / 10 for hour in range(72)]
        rows += support.make_series_rows(f"City {city}", celsius=celsius)
    return support.write_inputs(tmp_path_factory.mktemp("history"), clima_horario=rows)


@pytest.fixture
def cramped(spark, history_dir, monkeypatch):
    """Return a session with a single shuffle partition.

    Size thresholds are scaled down so that the history amounts to 16 splits and 32 full files.
    """
    history_bytes = files.size(spark, f"{history_dir}/clima_horario.parquet")
    monkeypatch.setattr(splits, "SPLIT_BYTES", history_bytes // 16)
    monkeypatch.setattr("veleta.sources.table.FULL_FILE_BYTES", history_bytes // 32)
    return make_isolated_session(
        spark, {"spark.sql.shuffle.partitions": "1", MIN_PARTITION_SIZE_KEY: "1"}
    )


def collect_job_stages(spark, job: Callable[[], object]) -> list:
    """Run `job` and return its stage metrics, or those of the streaming query it starts."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        if isinstance(query := job(), StreamingQuery):
            query.awaitTermination()
            group_id = query.runId
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage for job_info in job_infos for stage in job_info.stageIds}
    return [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]


def assert_no_task_skew(spark, job: Callable[[], object]) -> None:
    original_conf = spark.conf.getAll
    rows_per_task = [
        stage.shuffleReadRecords() / stage.numTasks()
        for stage in collect_job_stages(spark, job)
    ]
    assert 0 < max(rows_per_task) < NUM_HOURLY_ROWS / 8
    assert spark.conf.getAll == original_conf


def test_large_micro_batch_is_shuffled_once(cramped, history_dir, tmp_path):
    lake = Lake(cramped, str(tmp_path / "lake"), processed_partitions=("fecha",))
    raw = read_hours(cramped, history_dir)
    metadata = read_metadata(cramped, history_dir)
    input_dir = str(tmp_path / "inbox")

    def ingest_and_count_shuffled_rows(batch_df: DataFrame) -> int:
        batch_df.coalesce(1).write.parquet(input_dir, "append")
        stream_df = runner.read_parquet_stream(cramped, input_dir, raw.schema)
        stages = collect_job_stages(
            cramped, lambda: tables.start_hours(lake, stream_df, metadata)
        )
        return sum(stage.shuffleWriteRecords() for stage in stages)

    assert (
        NUM_HOURLY_ROWS <= ingest_and_count_shuffled_rows(raw) < 1.2 * NUM_HOURLY_ROWS
    )
    updates = {TEMPERATURE: lit(-3.0), "fecha_extraccion": lit("2024-07-09T00:00:00")}
    late_df = raw.filter("ciudad LIKE '%77'").withColumns(updates)
    ingest_and_count_shuffled_rows(late_df)
    expected_df = enrichment.processed_hours(raw.union(late_df), metadata)
    assert rows_of(lake.processed_hours.read()) == rows_of(expected_df)


def test_shuffle_keys_have_same_length_for_all_hours_of_day(raw):
    def check_keys(df: DataFrame, keys) -> DataFrame:
        assert df.select(size(keys[-1])).distinct().count() == 1
        assert df.select(keys[-1]).distinct().count() == 24
        return df

    assert rows_of(
        versions.reduce_hours_colocated(raw, ("ciudad", "time"), check_keys)
    ) == rows_of(raw)


def test_date_and_hour_are_shuffled_only_when_they_differ_from_timestamp(raw):
    def check_columns(df: DataFrame, keys) -> DataFrame:
        assert df.select("fecha", "hora").distinct().count() == 1
        return df

    assert rows_of(
        versions.reduce_hours_colocated(raw, ("ciudad", "time"), check_columns)
    ) == rows_of(raw)


def test_mismatched_date_and_hour_values_still_break_ties(spark):
    # Synthetic dates and hours, most of which deliberately disagree with the timestamp.
    dates = (None, "2024-06-30", "2024-07-01", "2024-07-02")
    hours = (None, "", "04", "05", "=")
    pairs = combinations(product(dates, hours), 2)
    rows = [
        (*raw_row(str(pair), "2024-07-01T05:00")[:-2], *date_hour)
        for pair in pairs
        for date_hour in pair
    ]
    raw = make_raw_df(spark, rows)
    keys = ("ciudad", "time")
    assert set(versions.reduce_hours_colocated(raw, keys).collect()) == set(
        versions.keep_latest(raw, keys).collect()
    )


def test_derived_columns_are_not_shuffled_in_large_metadata_join(spark, history_dir):
    session = make_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    raw = read_hours(session, history_dir)
    metadata = read_metadata(session, history_dir)
    processed_df = enrichment.processed_hours(raw, metadata)
    after_join, before_join = support.plan_of(processed_df).split("SortMergeJoin")
    assert (
        "sensacion_termica_c" in after_join and "sensacion_termica_c" not in before_join
    )
    assert processed_df.columns == PROCESSED_HOURS.names


def test_weather_code_imputation_scales_task_count_with_input(cramped, history_dir):
    def impute() -> None:
        codes_df = models.impute_weather_code(cramped, history_dir, cutoff="2024-07-03")
        assert len(codes_df.collect()) == NUM_HOURLY_ROWS / 3

    assert_no_task_skew(cramped, impute)


def test_unusual_day_ranking_scales_task_count_with_input(cramped, history_dir):
    def rank() -> None:
        assert (
            models.unusual_weather_days(cramped, history_dir).count()
            == NUM_HOURLY_ROWS / 24
        )

    assert_no_task_skew(cramped, rank)
