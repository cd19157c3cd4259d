"""Size-balanced sharding using minimax contiguous partitioning.

Groups of rows that must share a shard are sorted by key. A binary search finds the smallest
capacity at which a greedy pass fits them into the shards, and that pass sets the shard boundaries.

The sorted data stays distributed. The driver collects only a few groups and assumes that it can
split anywhere else, which can only underestimate the capacity. It then fetches the groups around
its cut points and retries. Once every cut point falls between two groups, that lower bound is
feasible and therefore optimal.
"""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from veleta.llm.frames import PassthroughColumns, with_prefix_sums, with_struct_fields
from veleta.sources.scratch import materialize

# Maximum number of groups fetched around each cut point per iteration.
PAGE_GROUPS = 256


class _GroupSpan(NamedTuple):
    """A group's range in the sorted data, as cumulative size offsets and as row numbers."""

    start: int
    end: int
    first_row: int
    end_row: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group: str,
    size: str,
    order_by: Sequence[str] = (),
    page_groups: int = PAGE_GROUPS,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's gapless zero-based position in its shard.

    Rows with equal `group` values, including null, share a shard, and shards are ordered by those
    values. Within a group, slots follow the `order_by` columns; tied rows get consecutive slots in
    arbitrary order. A `size` that is null or below 1 is treated as 1.

    The largest shard is as small as any contiguous partitioning allows. A group that exceeds the
    capacity needed by the others gets its own shard and does not raise that capacity. No shard is
    empty unless there are fewer groups than shards.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    passthrough = PassthroughColumns(df)
    weight = greatest(col(passthrough[size]).cast("long"), lit(1))
    # A unique id lets the sort split a huge group across partitions, even if its rows are identical.
    numbered = materialize(
        passthrough.rows.withColumn("serial", monotonically_increasing_id())
    )
    sort_keys = [passthrough[name] for name in (group, *order_by)]
    sorted_df = with_prefix_sums(
        numbered, [*sort_keys, "serial"], start=weight, row=lit(1)
    )
    groups = sorted_df.groupBy(sort_keys[0]).agg(
        F.min("start").alias("start"),
        F.max(col("start") + weight).alias("end"),
        F.min("row").alias("first_row"),
        (F.max("row") + 1).alias("end_row"),
    )
    start_rows = _find_shard_start_rows(
        materialize(groups.select(*_GroupSpan._fields)), num_shards, page_groups
    )
    return passthrough.restore(
        with_struct_fields(sorted_df, _get_shard_and_slot(col("row"), start_rows)),
        "shard",
        "slot",
    )


def _find_shard_start_rows(
    groups: DataFrame, num_shards: int, page_groups: int
) -> list[int]:
    """Return the first row number of each shard."""
    last_groups = _collect_groups(groups.orderBy(desc("start")).limit(num_shards))
    if not last_groups:
        return [0]
    # An oversized group lets the greedy pass advance by more than the capacity, so the lower bound
    # holds only if all of them are collected. At a feasible capacity there is at most one per shard.
    largest_groups = _collect_groups(
        groups.orderBy(col("start") - col("end"), "start").limit(num_shards)
    )
    spans, total_size = sorted({*last_groups, *largest_groups}), last_groups[0].end
    pages = materialize(
        groups.groupBy(expr(f"first_row div {page_groups}").alias("page")).agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_list(struct(*_GroupSpan._fields)).alias("groups"),
        )
    )
    while True:
        row_by_offset = (
            {g.start: g.first_row for g in spans}
            | {g.end: g.end_row for g in spans}
            | {0: 0}
        )
        cuts = _minimax_cuts(spans, total_size, num_shards)
        unconfirmed = [cut for cut in cuts if cut not in row_by_offset]
        if not unconfirmed:
            break
        nearby_groups = pages.filter(
            _contains_any_cut("start", "end", unconfirmed)
        ).select(inline("groups"))
        spans = sorted({*spans, *_collect_groups(nearby_groups)})

    # Assign one trailing group to each shard that the greedy pass left empty.
    starts = set(cuts[:-1])
    extra_starts = [g.start for g in last_groups if g.start not in starts][
        : num_shards - len(starts)
    ]
    return sorted(row_by_offset[start] for start in [*starts, *extra_starts])


def _minimax_cuts(
    spans: list[_GroupSpan], total_size: int, num_shards: int
) -> list[int]:
    def is_feasible(capacity: int) -> bool:
        return _greedy_cuts(spans, total_size, num_shards, capacity)[-1] == total_size

    return _greedy_cuts(
        spans,
        total_size,
        num_shards,
        bisect_left(range(total_size), True, 1, key=is_feasible),
    )


def _greedy_cuts(
    spans: list[_GroupSpan], total_size: int, num_shards: int, capacity: int
) -> list[int]:
    """Return 0 and each shard's end offset, filling greedily without splitting any of `spans`."""
    cuts = [0]
    while cuts[-1] < total_size and len(cuts) <= num_shards:
        cut = min(cuts[-1] + capacity, total_size)
        prev_span = spans[bisect_left(spans, (cut,)) - 1]
        if prev_span.start < cut < prev_span.end:
            cut = prev_span.start if prev_span.start > cuts[-1] else prev_span.end
        cuts.append(cut)
    return cuts


def _collect_groups(groups: DataFrame) -> list[_GroupSpan]:
    return [_GroupSpan(*row) for row in groups.collect()]


def _contains_any_cut(start_col: str, end_col: str, cuts: list[int]) -> Column:
    sorted_cuts = np.array(cuts)

    @arrow_udf("boolean")
    def contains_cut(starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(sorted_cuts, starts) < np.searchsorted(sorted_cuts, ends)
        )

    return contains_cut(start_col, end_col)


def _get_shard_and_slot(row_number: Column, start_rows: list[int]) -> Column:
    shard_starts = np.array(start_rows)

    @arrow_udf("shard int, slot long")
    def locate_rows(row_numbers: pa.Array) -> pa.Array:
        shard = np.searchsorted(shard_starts, row_numbers, "right") - 1
        slot = row_numbers.to_numpy() - shard_starts[shard]
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    return locate_rows(row_number)
