"""A path-based table that wraps Spark's reader and writer with safeguards that plain files lack.

Parquet and ORC accept appends with any schema, infer the hour "03" as the integer 3, and delete a
directory's contents before overwriting it. `Table` protects against all three. Concurrent writers
are not supported.

Replacement data is written once, in its final layout, to `_staging` next to the table, and is
committed by renaming. Existing data is never deleted: replaced files move to `_replaced`, where
they remain available for rollback until an operator or a lifecycle rule removes them.
"""

import dataclasses
import json
import logging
import posixpath
import secrets
import time
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, lit, pmod, xxhash64
from pyspark.sql.types import DataType, StructField, StructType

from veleta.operators.screening import split_by_bloom_filter
from veleta.schemas import struct
from veleta.sources import files
from veleta.sources.scratch import cached
from veleta.sources.splits import (
    ROW_GROUP_BYTES,
    bind_to_session,
    estimate_input_bytes,
    get_reader_session,
    clone_session,
    with_scaled_shuffle_partitions,
)

log = logging.getLogger(__name__)

FORMATS = ("parquet", "orc", "delta")
DATE_COLUMN = "fecha"

# An upsert compacts files below this size. For files of at least this size, it copies the
# unmatched rows without a shuffle.
FULL_FILE_BYTES = 512 << 10

# A task keeps fewer than this many files open, since each one buffers a row group in memory.
MAX_OPEN_FILES = 64

Transform = Callable[[DataFrame], DataFrame]


class SchemaMismatchError(ValueError):
    """Raised when a batch's schema does not match the table's."""

    def __init__(self, path: str, differences: dict[str, tuple[str, str]]):
        self.differences = differences
        details = "; ".join(
            f"{name} is {expected} in the table and {actual} in the batch"
            for name, (expected, actual) in differences.items()
        )
        super().__init__(f"Batch refused for {path}: {details}")


class LayoutMismatchError(ValueError):
    """Raised when the stored format or partitioning differs from the table's configuration."""


@dataclasses.dataclass(frozen=True)
class Table:
    """A path with a declared schema, partition columns and format.

    Columns prefixed with an underscore are internal to a job: they are optional in the data files
    and hidden from readers that do not declare them. Each partition is split into `clusters`
    buckets by a hash of the `cluster_by` column. Writes colocate the rows of each bucket, so
    updating a few keys touches few files. The shuffle is skipped only for writes large enough to
    fill many files per partition anyway.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    cluster_by: str | None = None
    clusters: int = 1

    def with_columns(self, **columns: DataType) -> "Table":
        """Return a copy of this table with additional columns in its declared schema."""
        return dataclasses.replace(
            self, schema=StructType([*self.schema, *struct(**columns)])
        )

    def has_data(self) -> bool:
        """Return whether any data file has been committed."""
        return files.find_first_data_file(self.spark, self.path) is not None

    def is_committed(self) -> bool:
        """Return whether a write has completed, as opposed to leaving partial output."""
        marker = (
            "_delta_log/00000000000000000000.json"
            if self.format == "delta"
            else "_SUCCESS"
        )
        return files.exists(self.spark, f"{self.path}/{marker}")

    def read(self) -> DataFrame:
        """Read all rows with the declared schema. Fails if the table was never written."""
        return self._load([self.path])

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table was never written."""
        return self._load([self.path] if self.has_data() else [])

    def read_as_stored(self) -> DataFrame:
        """Read all rows with the schema written by the last overwrite."""
        self._require_format()
        df = self.spark.read.format(self.format).load(self.path)
        return df.drop(*[name for name in df.columns if name.startswith("_")])

    def read_dates(self, dates: Iterable[str]) -> DataFrame:
        """Read the rows for the given dates without listing other date partitions."""
        dates = sorted(dates)
        if self._is_dated and self.format != "delta":
            self._require_layout(files.find_first_data_file(self.spark, self.path))
            df = self._load(self._folders(dates))
        else:
            df = self.read_or_empty()
        return df.filter(col(DATE_COLUMN).isin(dates))

    def append(self, df: DataFrame, num_partitions: int | None = None) -> int:
        """Append rows matching the table schema and return their count. Stored rows are unchanged.

        Passing `num_partitions`, the number of table partitions that `df` spans, can let a large
        append skip the shuffle.
        """
        self.recover()
        return self._save(self._conforming(df), "append", (), None, num_partitions)[
            "rows"
        ]

    def append_missing(self, df: DataFrame, lineage_cols: Sequence[str]) -> int:
        """Idempotently retry an append that may have been fully or partially written.

        `lineage_cols` identify the input each row came from. Only existing rows from the same input
        count as already written, so identical rows from different inputs are all kept.
        """
        self.recover()
        if not self.has_data():
            return self.append(df)
        with cached(self._conforming(df)) as df:
            existing_df = (
                self.read_dates(collect_distinct_dates(df))
                if self._is_dated
                else self.read()
            )
            written_df = existing_df.join(
                df.select(*lineage_cols).distinct(), list(lineage_cols), "left_semi"
            )
            missing_df = (
                df
                if written_df.isEmpty()
                else df.exceptAll(written_df.select(*df.columns))
            )
            return self._save(missing_df, "append")["rows"]

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table's data and schema, and return the number of rows written.

        As with every replacement, existing rows stay readable until the new ones are fully written.
        `df` can therefore read from this table, and a failed write leaves the table unchanged.
        """
        return self.overwrite_tallying(df, ())["rows"]

    def overwrite_tallying(
        self, df: DataFrame, metric_cols: Sequence[str]
    ) -> dict[str, int]:
        """Overwrite the table and return the sums of `metric_cols` plus the row count as "rows".

        Metric columns are not stored. They are summed in the write tasks, which Spark counts only
        once even if they are retried.
        """
        self._require_format()
        self.recover()
        if self.format == "delta":
            options = {"overwriteSchema": True, "partitionOverwriteMode": "static"}
            return self._save(df, "overwrite", metric_cols, **options)
        staging_path, metrics = self._stage(df, metric_cols)
        self._swap(staging_path, outgoing=[""], incoming=[""])
        return metrics

    def rewrite(self, df: DataFrame) -> int:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned.

        The schema must not change.
        """
        self.recover()
        df = self._conforming(df)
        if self.format == "delta":
            return self._save(df, "overwrite", partitionOverwriteMode="dynamic")["rows"]
        staging_path, metrics = self._stage(df)
        partition_dirs = [""]
        if self.partition_by and self.has_data():
            partition_dirs = files.glob_paths(
                self.spark, staging_path, self._partition_pattern
            )
        self._swap(staging_path, outgoing=partition_dirs, incoming=partition_dirs)
        return metrics["rows"]

    def update(
        self,
        row_filter: Transform,
        transform: Transform,
        dates: Sequence[str] | None = None,
    ) -> int:
        """Rewrite the files containing rows selected by `row_filter`; return the written row count.

        `transform` receives all rows of those files and returns their replacements plus any inserts.
        Other files are not rewritten, and if `dates` is given, other dates are not listed.
        """
        self.recover()
        existing_df = self._read_some(dates)
        if self.format == "delta":
            date_literals = ", ".join(map(repr, dates or [""]))
            options = (
                {}
                if dates is None
                else {"replaceWhere": f"{DATE_COLUMN} IN ({date_literals})"}
            )
            return self._save(
                self._conforming(transform(existing_df)), "overwrite", **options
            )["rows"]

        affected_files = self._holders(existing_df, row_filter)
        return self._replace_files(
            affected_files, transform(self._load_files(affected_files))
        )

    def upsert(
        self, keys: DataFrame, transform: Transform, dates: Sequence[str] | None = None
    ) -> int:
        """Run an `update` in which `transform` receives only the rows that match `keys`."""

        def filter_by_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return df.join(keys, keys.columns, how).select(*df.columns)

        def apply_upsert(df: DataFrame) -> DataFrame:
            return filter_by_keys(df, "left_anti").unionByName(
                transform(filter_by_keys(df))
            )

        def find_matching_files(df: DataFrame) -> DataFrame:
            return filter_by_keys(df.select(*keys.columns, "_file").distinct())

        if self.format == "delta":
            return self.update(filter_by_keys, apply_upsert, dates)
        self.recover()
        existing_df = self._read_some(dates)
        affected_files = self._holders(existing_df, find_matching_files)
        file_sizes = {
            name: files.size(self.spark, f"{self.path}/{name}")
            for name in affected_files
        }
        large_files = {
            name for name, size in file_sizes.items() if size >= FULL_FILE_BYTES
        }
        num_partitions = (
            len(dates) if dates and self.partition_by == (DATE_COLUMN,) else None
        )
        is_small_rewrite = sum(file_sizes.values()) < FULL_FILE_BYTES
        if is_small_rewrite or keys.dtypes != existing_df.select(*keys.columns).dtypes:
            merged_df = apply_upsert(self._load_files(affected_files))
            return self._replace_files(affected_files, merged_df, None, num_partitions)
        if self._is_dated and DATE_COLUMN in keys.columns:
            # Most keys in a batch are for new dates. They cannot match and would saturate the Bloom filter.
            keys = keys.filter(
                col(DATE_COLUMN).isin(
                    collect_distinct_dates(self._load_files(affected_files))
                )
            )
        large_candidates, large_unmatched = split_by_bloom_filter(
            self._load_files(large_files), keys
        )
        small_candidates, small_unmatched = split_by_bloom_filter(
            self._load_files(file_sizes.keys() - large_files), keys
        )
        merged_df = self._conforming(
            apply_upsert(large_candidates.union(small_candidates))
        ).union(small_unmatched)
        return self._replace_files(
            affected_files, merged_df, large_unmatched, num_partitions
        )

    def recover(self) -> None:
        """Complete a commit that was interrupted while moving files. Runs before every write."""
        if pending_moves := files.read_marker(self.spark, self._pending_note):
            self._publish(json.loads(pending_moves))
            log.warning("Finished an interrupted replacement in %s", self.path)

    @property
    def _is_dated(self) -> bool:
        return self.partition_by[:1] == (DATE_COLUMN,)

    @property
    def _partition_pattern(self) -> str:
        return "/".join(f"{name}=*" for name in self.partition_by)

    @property
    def _layer(self) -> str:
        return posixpath.dirname(self.path) or "."

    @property
    def _name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def _pending_note(self) -> str:
        return f"{self._layer}/_staging/{self._name}/pending"

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        self._require_format()
        if self.format == "delta":
            return self.spark.read.format("delta").load(self.path).to(self.schema)
        reader = get_reader_session(self.spark).read.format(self.format)
        df = reader.schema(self.schema).option("basePath", self.path).load(paths)
        return bind_to_session(self.spark, df.select(*self.schema.names))

    def _load_files(self, relative_paths: Iterable[str]) -> DataFrame:
        return self._load([f"{self.path}/{path}" for path in sorted(relative_paths)])

    def _read_some(self, dates: Sequence[str] | None) -> DataFrame:
        return self.read_or_empty() if dates is None else self.read_dates(dates)

    def _holders(self, existing_df: DataFrame, row_filter: Transform) -> list[str]:
        """Return the table-relative paths of files containing rows selected by `row_filter`."""
        if not existing_df.inputFiles():
            return []
        depth = len(self.partition_by) + 1
        with_file_df = existing_df.withColumn("_file", input_file_name())
        file_rows = row_filter(with_file_df).select("_file").distinct().collect()
        return [unquote("/".join(path.split("/")[-depth:])) for path, in file_rows]

    def _replace_files(
        self,
        outgoing: Sequence[str],
        df: DataFrame,
        prepartitioned_df: DataFrame | None = None,
        num_partitions: int | None = None,
    ) -> int:
        staging_path, metrics = self._stage(
            self._conforming(df), (), prepartitioned_df, num_partitions
        )
        pattern = posixpath.join(self._partition_pattern, "part-*")
        incoming = (
            files.glob_paths(self.spark, staging_path, pattern)
            if metrics["rows"]
            else []
        )
        self._swap(staging_path, outgoing, incoming)
        return metrics["rows"]

    def _folders(self, dates: Iterable[str]) -> list[str]:
        partition_dirs = [f"{self.path}/{DATE_COLUMN}={day}" for day in dates]
        return [path for path in partition_dirs if files.exists(self.spark, path)]

    def _stage(
        self,
        df: DataFrame,
        metric_cols: Sequence[str] = (),
        prepartitioned_df: DataFrame | None = None,
        num_partitions: int | None = None,
    ) -> tuple[str, dict[str, int]]:
        timestamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
        staging_path = files.new_temp_path(
            f"{self._layer}/_staging/{self._name}", timestamp
        )
        try:
            staging_table = dataclasses.replace(self, path=staging_path)
            return staging_path, staging_table._save(
                df, "error", metric_cols, prepartitioned_df, num_partitions
            )
        except Exception:
            files.delete_temp_path(self.spark, staging_path)
            raise

    def _swap(
        self, staging_path: str, outgoing: Sequence[str], incoming: Sequence[str]
    ) -> None:
        """Replace `outgoing` table paths with `incoming` staged paths; "" means the whole table."""
        version = f"{self._name}/{posixpath.basename(staging_path)}"
        existing_paths = [
            path for path in outgoing if files.exists(self.spark, f"{self.path}/{path}")
        ]
        moves = [
            (f"{self._name}/{path}", f"_replaced/{version}/{path}")
            for path in existing_paths
        ]
        moves += [
            (f"_staging/{version}/{path}", f"{self._name}/{path}") for path in incoming
        ]
        files.write_marker(self.spark, self._pending_note, json.dumps(moves))
        self._publish(moves)
        files.delete_temp_path(self.spark, staging_path)

    def _publish(self, moves: Sequence[Sequence[str]]) -> None:
        files.move_all(self.spark, self._layer, moves)
        files.write_marker(self.spark, self._pending_note, "")
        self.spark.catalog.refreshByPath(self.path)

    def _save(
        self,
        df: DataFrame,
        mode: str,
        metric_cols: Sequence[str] = (),
        prepartitioned_df: DataFrame | None = None,
        num_partitions: int | None = None,
        **options: str | bool,
    ) -> dict[str, int]:
        """Write `df` along with the optional `prepartitioned_df`, which is not shuffled."""
        df = self._laid_out(with_scaled_shuffle_partitions(df), num_partitions)
        if prepartitioned_df is not None:
            df = df.unionByName(prepartitioned_df)
        if self.format == "delta" and "overwriteSchema" not in options:
            options["mergeSchema"] = True
        options |= {"compression": "zstd", "parquet.block.size": str(ROW_GROUP_BYTES)}
        # Attempts with the same ID share a temporary directory. Use a random ID so that this
        # commit does not also publish files left there by a killed write.
        options["mapreduce.job.application.attempt.id"] = str(secrets.randbits(31))
        observation = Observation()
        sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
        writer = (
            df.observe(observation, count("*").alias("rows"), *sum_exprs)
            .drop(*metric_cols)
            .write
        )
        writer.save(
            self.path, self.format, mode, list(self.partition_by) or None, **options
        )
        return {name: total or 0 for name, total in observation.get.items()}

    def _laid_out(self, df: DataFrame, num_partitions: int | None) -> DataFrame:
        """Repartition `df`, which spans `num_partitions` table partitions, to limit output files.

        The shuffle is skipped if every core has enough data to fill a file in each partition.
        """
        if num_partitions and num_partitions < MAX_OPEN_FILES:
            num_tasks = estimate_input_bytes(df) // (num_partitions * FULL_FILE_BYTES)
            if num_tasks >= self.spark.sparkContext.defaultParallelism:
                # With one open writer per partition, tasks can also skip the sort.
                writer_conf = {
                    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)
                }
                return bind_to_session(
                    clone_session(df.sparkSession, writer_conf), df
                ).coalesce(num_tasks)
        # A city's hourly rows compress well only when adjacent, so split each date into its
        # subpartitions after the shuffle.
        shuffle_keys = [DATE_COLUMN] if self._is_dated else list(self.partition_by)
        if self.clusters > 1 and self.cluster_by in df.columns:
            df = df.withColumn(
                "_cluster", pmod(xxhash64(self.cluster_by), self.clusters)
            )
            shuffle_keys.append("_cluster")
        # Rebalancing writes each group to few files and splits groups too large for one task.
        return (
            df.hint("rebalance", *shuffle_keys).drop("_cluster") if shuffle_keys else df
        )

    def _conforming(self, df: DataFrame) -> DataFrame:
        """Validate `df` against the declared and stored schemas; return it in table column order."""
        self._require_format()
        self._require_columns(self.schema, df.schema)
        if self.format != "delta" and (
            sample_file := files.find_first_data_file(self.spark, self.path)
        ):
            self._require_layout(sample_file)
            stored_schema = (
                self.spark.read.format(self.format)
                .load(f"{self.path}/{sample_file}")
                .schema
            )
            self._require_columns(
                self._file_columns(stored_schema), self._file_columns(df.schema)
            )
        return df.select(*self.schema.names)

    def _file_columns(self, schema: StructType) -> list[StructField]:
        return [
            field
            for field in schema
            if field.name not in self.partition_by and not field.name.startswith("_")
        ]

    def _require_columns(
        self, expected: Iterable[StructField], actual: Iterable[StructField]
    ) -> None:
        expected_types = {
            field.name: field.dataType.simpleString() for field in expected
        }
        actual_types = {field.name: field.dataType.simpleString() for field in actual}
        differences = {
            name: (expected_types.get(name, "absent"), actual_types.get(name, "absent"))
            for name in expected_types | actual_types
            if expected_types.get(name) != actual_types.get(name)
        }
        if differences:
            raise SchemaMismatchError(self.path, differences)

    def _require_layout(self, sample_file: str | None) -> None:
        if sample_file is None:
            return
        partition_cols = tuple(
            segment.partition("=")[0] for segment in sample_file.split("/")[:-1]
        )
        if partition_cols != self.partition_by:
            raise LayoutMismatchError(
                f"{self.path} is partitioned by {partition_cols}, not {self.partition_by}"
            )

    def _require_format(self) -> None:
        # Reading a Delta table as plain files would also return logically deleted rows.
        if self.format != "delta" and files.exists(
            self.spark, f"{self.path}/_delta_log"
        ):
            raise LayoutMismatchError(
                f"{self.path} is a Delta table, not {self.format}"
            )


def collect_distinct_dates(df: DataFrame) -> list[str]:
    """Collect the distinct dates in `df`: at most one value per day, regardless of row count."""
    return [row[DATE_COLUMN] for row in df.select(DATE_COLUMN).distinct().collect()]
