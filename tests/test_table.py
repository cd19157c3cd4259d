"""Tests for lake table round trips and write validation."""

import dataclasses
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from tests.support import (
    list_data_files,
    make_df,
    hour_at,
    make_raw_df,
    raw_row,
    rows_of,
)
from veleta import Lake
from veleta.schemas import LONG, TEXT, struct
from veleta.sources import files
from veleta.sources.lake import BY_DATE
from veleta.sources.table import LayoutMismatchError, SchemaMismatchError, Table

ROWS = [raw_row("A", hour_at(3)), raw_row("B", hour_at(3)), raw_row("A", hour_at(27))]
KEY_VALUE_SCHEMA = struct(key=TEXT, fecha=TEXT, value=TEXT)
MONDAY, TUESDAY = "2024-07-01", "2024-07-02"


def upsert_monday(table, transform):
    table.upsert(
        make_df(table.spark, [(MONDAY,)], "fecha string"),
        transform,
        [MONDAY, "2024-07-03"],
    )


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_append_accumulates_rows_and_keeps_partition_keys_as_strings(
    spark, lake, format
):
    table = dataclasses.replace(lake, format=format).raw_hours
    batch_df = make_raw_df(spark, ROWS)
    assert table.append(batch_df) == 3
    initial_files = list_data_files(table)
    table.append(batch_df.select(*reversed(batch_df.columns)))

    assert rows_of(table.read()) == sorted(ROWS * 2)
    assert initial_files < list_data_files(table)
    assert Path(table.path, "fecha=2024-07-01", "hora=03").is_dir()


@pytest.mark.parametrize("write", [Table.append, Table.rewrite])
def test_write_rejects_schema_mismatch(spark, lake, write):
    table = lake.raw_hours
    batch_df = make_raw_df(spark, ROWS)
    table.append(batch_df)
    mismatched_df = batch_df.withColumnRenamed("precipitation", "gust").withColumn(
        "weather_code", lit(3)
    )
    with pytest.raises(SchemaMismatchError) as exc_info:
        write(table, mismatched_df)
    assert exc_info.value.differences == {
        "precipitation": ("double", "absent"),
        "weather_code": ("double", "int"),
        "gust": ("absent", "double"),
    }
    assert rows_of(table.read()) == sorted(ROWS)


def test_schema_and_partitioning_are_enforced_after_first_write(spark, lake):
    batch_df = make_raw_df(spark, ROWS)
    lake.raw_hours.append(batch_df)
    subset_lake = dataclasses.replace(lake, variables=lake.variables[:-1])
    with pytest.raises(
        SchemaMismatchError, match="weather_code is double in the table and absent"
    ):
        subset_lake.raw_hours.append(batch_df.drop("weather_code"))
    with pytest.raises(LayoutMismatchError):
        dataclasses.replace(lake, raw_partitions=BY_DATE).raw_hours.append(batch_df)


def test_overwrite_replaces_rows_and_schema(spark, lake):
    table = lake.processed_hours
    table.overwrite(make_raw_df(spark, ROWS))
    assert table.overwrite(make_df(spark, [(1,)], "other long")) == 1
    assert table.read_as_stored().toArrow().to_pylist() == [{"other": 1}]


def test_reading_missing_table(lake):
    assert lake.raw_hours.read_or_empty().count() == 0
    with pytest.raises(AnalysisException):
        lake.raw_hours.read()


def test_non_delta_table_rejects_delta_directory(spark, lake):
    Path(lake.raw_hours.path, "_delta_log").mkdir(parents=True)
    with pytest.raises(LayoutMismatchError):
        lake.raw_hours.read()
    with pytest.raises(LayoutMismatchError):
        lake.raw_hours.overwrite(make_raw_df(spark, ROWS))


def test_lake_rejects_unsupported_format(spark):
    with pytest.raises(ValueError, match="format"):
        Lake(spark, "anywhere", format="csv")


@pytest.mark.parametrize("layout", [(), BY_DATE])
def test_upsert_changes_only_target_dates(spark, lake, layout):
    table = lake.table("values", KEY_VALUE_SCHEMA, layout)
    table.append(
        make_df(spark, [("a", MONDAY, "old"), ("a", TUESDAY, "old")], KEY_VALUE_SCHEMA)
    )
    tuesday_files = {path for path in list_data_files(table) if TUESDAY in str(path)}

    upsert_monday(
        table, lambda existing_df: existing_df.withColumn("value", lit("new"))
    )

    assert rows_of(table.read()) == [("a", MONDAY, "new"), ("a", TUESDAY, "old")]
    assert tuesday_files <= list_data_files(table)
    assert not list(Path(lake.root, "_staging").rglob("*.parquet"))


@pytest.mark.parametrize("layout", [(), BY_DATE, ("fecha", "key")])
def test_upsert_can_delete_all_rows_for_a_date(spark, lake, layout):
    table = lake.table("values", KEY_VALUE_SCHEMA, layout)
    table.append(
        make_df(spark, [("a", MONDAY, "old"), ("a", TUESDAY, "old")], KEY_VALUE_SCHEMA)
    )
    upsert_monday(table, lambda existing_df: existing_df.filter("value <> 'old'"))
    assert rows_of(table.read()) == [("a", TUESDAY, "old")]


def test_rewrite_replaces_only_affected_partitions(spark, tmp_path):
    table = Lake(spark, str(tmp_path / "odd name 100%")).table(
        "values", KEY_VALUE_SCHEMA, ("fecha", "key")
    )
    table.append(
        make_df(
            spark, [("a: b", MONDAY, "old"), ("c d", MONDAY, "old")], KEY_VALUE_SCHEMA
        )
    )
    table.rewrite(make_df(spark, [("a: b", MONDAY, "new")], KEY_VALUE_SCHEMA))
    paths = list_data_files(table)
    values_by_partition = {
        path.parent.name: pq.read_table(path)["value"].to_pylist() for path in paths
    }
    assert values_by_partition == {"key=a%3A b": ["new"], "key=c d": ["old"]}


@pytest.mark.parametrize("write", [Table.overwrite, Table.rewrite])
def test_failed_write_leaves_table_unchanged(spark, lake, write):
    table = lake.table("values", KEY_VALUE_SCHEMA)
    table.append(make_df(spark, [("a", MONDAY, "old")], KEY_VALUE_SCHEMA))
    failing_df = table.read().withColumn("value", raise_error("key").cast("string"))
    with pytest.raises(SparkRuntimeException):
        write(table, failing_df)
    assert rows_of(table.read()) == [("a", MONDAY, "old")]


def test_replaced_files_are_archived_not_deleted(spark, lake):
    table = lake.table("values", KEY_VALUE_SCHEMA)
    table.append(make_df(spark, [("a", MONDAY, "old")], KEY_VALUE_SCHEMA))
    original_files = {path.name for path in list_data_files(table)}
    table.overwrite(table.read().limit(0))
    assert {
        path.name for path in Path(lake.root, "_replaced").rglob("part-*")
    } == original_files
    with pytest.raises(ValueError, match="not made by this process"):
        files.delete_temp_path(spark, table.path)


@pytest.mark.parametrize("moves_made", [0, 1, 2])
@pytest.mark.parametrize("whole", [False, True])
def test_next_write_completes_interrupted_swap(
    spark, lake, monkeypatch, whole, moves_made
):
    table = lake.table("values", KEY_VALUE_SCHEMA, () if whole else BY_DATE)
    move_all = files.move_all
    table.append(make_df(spark, [("a", MONDAY, "first")], KEY_VALUE_SCHEMA))
    add_second_row = make_df(spark, [("b", MONDAY, "second")], KEY_VALUE_SCHEMA).union

    def move_then_interrupt(spark, directory, moves):
        move_all(spark, directory, moves[:moves_made])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_all", move_then_interrupt)
        (
            table.overwrite(add_second_row(table.read()))
            if whole
            else upsert_monday(table, add_second_row)
        )
    upsert_monday(
        table, make_df(spark, [("c", MONDAY, "third")], KEY_VALUE_SCHEMA).union
    )
    assert rows_of(table.read(), "value") == [("first",), ("second",), ("third",)]


def test_append_missing_is_idempotent_per_origin(spark, lake):
    table = lake.raw_hours.with_columns(_origin=LONG)

    def make_batch(rows, origin):
        return make_raw_df(spark, rows).withColumn("_origin", lit(origin).cast("long"))

    lake.raw_hours.append(make_raw_df(spark, ROWS))
    table.append(make_batch(ROWS, 1).union(make_batch(ROWS[:1], 2)))
    assert table.append_missing(make_batch(ROWS * 2, 2), ["_origin"]) == 5
    assert table.append_missing(make_batch(ROWS * 2, 2), ["_origin"]) == 0
    assert rows_of(lake.raw_hours.read()) == sorted(ROWS * 4)


def test_append_does_not_commit_files_from_aborted_append(spark, lake):
    table = lake.table("values", KEY_VALUE_SCHEMA)
    task_output_path = f"{table.path}/_temporary/0/task_20240701_0001_m_000000"
    make_df(spark, [("a", MONDAY, "never committed")], KEY_VALUE_SCHEMA).write.parquet(
        task_output_path
    )
    table.append(make_df(spark, [("b", MONDAY, "committed")], KEY_VALUE_SCHEMA))
    assert rows_of(table.read(), "value") == [("committed",)]
