"""Find earlier days, across all cities, whose temperature curve resembles a city's latest day.

Curves are indexed in a hierarchical k-means tree. Oversized cells are split recursively, so depth
grows with the data while leaf size stays stable. Each target first probes its nearest leaves, and
the distance found there bounds its search of the remaining leaves. The tree is stored in
DataFrames: nothing is sampled, collected or broadcast.
"""

from collections.abc import Callable
from functools import partial, reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from veleta.functions.clock import format_epoch_day
from veleta.models import kernels
from veleta.operators.series import get_complete_curves, build_hourly_array
from veleta.operators.versions import first_row, measured, top_n_per_key
from veleta.schemas import DOUBLE, LONG, TEMPERATURE, TEXT, struct
from veleta.sources.scratch import materialize, materialize_with_count

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)

# A cell with more curves than this is split into at most `FAN_OUT` child cells per level.
CELL_ROWS = 2048
FAN_OUT = 64

# Approximate number of rows from each side that a task compares at a time.
BLOCK_ROWS = 50_000

_MATCHES_SCHEMA = struct(
    ciudad=TEXT, day=LONG, analog_ciudad=TEXT, analog_day=LONG, distance=DOUBLE
)
_PART_SUMS_SCHEMA = struct(cell=LONG, part=LONG, size=LONG, total=ArrayType(DOUBLE))


def find_analog_days(
    raw: DataFrame,
    count: int = 5,
    radius_factor: float = 0.5,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the `count` most similar earlier complete days for each city's latest complete day.

    A cell is probed if its boundary is within `radius_factor` times the target's distance bound. A
    factor of 1 gives an exact search; 0.5 loses little recall, since a neighbor rarely lies
    directly across a boundary. Reported distances are always exact.
    """
    complete_curves = get_complete_curves(measured(raw, TEMPERATURE), TEMPERATURE)
    curves = materialize(complete_curves.withColumn("cell", lit(0).cast("long")))
    # Only the earliest `count` duplicates of a curve can match. Drop the rest to avoid cell skew.
    candidates = top_n_per_key(curves, ["curve"], ["day", "ciudad"], count, "copy")
    tree = _Tree(materialize(candidates), cell_rows, block_rows)
    targets = materialize(first_row(curves, ["ciudad"], [desc("day")]))

    def get_top_matches(matches: DataFrame) -> DataFrame:
        order = ["distance", "analog_day", "analog_ciudad"]
        return top_n_per_key(matches, ["ciudad"], order, count, "analog_rank")

    # Only leaves with an earlier day are probed, so `count` leaves yield at least `count` matches.
    initial_probes = tree.leaves(
        targets.withColumn("margin", lit(float("inf"))), most=count
    )
    initial_matches = materialize(
        get_top_matches(tree.matches(initial_probes, count)).drop("analog_rank")
    )
    bounds = initial_matches.groupBy("ciudad").agg(
        (radius_factor * F.max("distance")).alias("margin")
    )
    extra_probes = tree.leaves(targets.join(bounds, "ciudad")).join(
        initial_probes, ["ciudad", "cell"], "anti"
    )
    return get_top_matches(
        initial_matches.unionByName(tree.matches(extra_probes, count))
    ).select(
        "ciudad",
        format_epoch_day(col("day")).alias("fecha"),
        "analog_rank",
        "analog_ciudad",
        format_epoch_day(col("analog_day")).alias("analog_fecha"),
        "distance",
    )


class _Tree:
    """K-means tree storing each curve's leaf `cell` and, per level, each split cell's children."""

    def __init__(self, curves: DataFrame, cell_rows: int, block_rows: int):
        # All centroids of a cell must fit in a single block.
        self._block_rows = max(block_rows, FAN_OUT)
        self._levels = []
        leaf_curves = []
        size = col("size")
        cell_sizes = curves.groupBy("cell").agg(F.count("*").alias("size"))
        while True:
            oversized, num_oversized = materialize_with_count(
                cell_sizes.where(size > cell_rows)
            )
            leaf_curves.append(curves.join(oversized, "cell", "anti"))
            if not num_oversized:
                break
            split_counts = oversized.select(
                "cell", ceil(4 * size / cell_rows).alias("parts")
            )
            curves, children = self._divide(curves.join(split_counts, "cell"))
            self._levels.append(children)
            # Curves the centroids cannot separate stay in one leaf, which is searched in blocks.
            splittable = children.join(oversized.toDF("cell", "before"), "cell").where(
                size < col("before")
            )
            cell_sizes = splittable.select(col("part").alias("cell"), size)
        self._curves = reduce(DataFrame.unionByName, leaf_curves)

    def leaves(self, targets: DataFrame, most: int | None = None) -> DataFrame:
        """Pair each target with the leaves within its `margin`, or the `most` nearest of those."""
        probes = targets.withColumn("distance", lit(0.0))
        descend = partial(kernels.parts_to_visit, most=most or FAN_OUT)
        for children in self._levels:
            child_probes = self._meet(probes, children, descend, probes.schema)
            probes = child_probes.unionByName(probes.join(children, "cell", "anti"))
            if most:
                probes = top_n_per_key(
                    probes, ["ciudad"], ["distance", "cell"], most, "at"
                ).drop("at")
            probes = materialize(probes)
        return probes

    def matches(self, probes: DataFrame, count: int) -> DataFrame:
        """Return each target's top `count` matches in every leaf it probes."""
        return self._meet(
            probes,
            self._curves,
            partial(kernels.best_matches, k=count),
            _MATCHES_SCHEMA,
        )

    def _divide(self, curves: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split each cell with one full k-means iteration from `parts` seeds selected by hash."""
        distinct_curves = curves.where(col("copy") == 1)
        seeds = (
            top_n_per_key(
                distinct_curves, ["cell"], [xxhash64("curve")], FAN_OUT, "number"
            )
            .where(col("number") <= col("parts"))
            .select("cell", xxhash64("cell", "number").alias("part"), "curve")
        )
        curves = curves.drop("parts")
        partial_sums = self._meet(
            curves, materialize(seeds), kernels.part_sums, _PART_SUMS_SCHEMA
        )
        mean = build_hourly_array("sum(total[{hour}]) / sum(size)").alias("curve")
        centroids = materialize(partial_sums.groupBy("cell", "part").agg(mean))
        assigned_curves = materialize(
            self._meet(curves, centroids, kernels.in_closest_part, curves.schema)
        )
        child_stats = assigned_curves.groupBy(col("cell").alias("part")).agg(
            F.count("*").alias("size"), F.min("day").alias("day")
        )
        return assigned_curves, materialize(centroids.join(child_stats, "part"))

    def _meet(
        self,
        left: DataFrame,
        right: DataFrame,
        kernel: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup both sides by cell and apply `kernel` once per pair of left and right blocks."""

        def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                ceil(F.count("*") / self._block_rows).alias(output_col)
            )

        block_counts = materialize(
            count_blocks(left, "across").join(count_blocks(right, "down"), "cell")
        )

        def group_by_block(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            return (
                df.join(block_counts, "cell")
                .withColumn(salt_col, pmod(xxhash64(*df.columns), col(salt_col)))
                .withColumn(
                    replica_col, explode(sequence(lit(0), col(replica_col) - 1))
                )
                .groupBy("cell", "across", "down")
            )

        def apply_kernel(
            left_pdf: pd.DataFrame, right_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            if left_pdf.empty or right_pdf.empty:
                return pd.DataFrame()
            return kernel(left_pdf, right_pdf)[schema.names]

        cogrouped = group_by_block(left, "across", "down").cogroup(
            group_by_block(right, "down", "across")
        )
        return cogrouped.applyInPandas(apply_kernel, schema)
