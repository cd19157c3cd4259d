"""Pack pieces into training sequences with bulk-synchronous best-fit bin packing.

Each iteration range-sorts the pending pieces together with the gaps (remaining capacity) of open
sequences, largest first. In that order, each gap is pushed onto a stack and each piece pops the top
one, which is the smallest remaining gap it fits. The stack height is a prefix sum, so the sweep is
distributed and pieces are matched to gaps by height. Pieces competing for a gap are assigned in
rank order. The longest unmatched pieces open new sequences, the gaps are updated, and the remaining
pieces are deferred to the next iteration.

The maximum pending length drops by more than a third per iteration, so any number of pieces takes
at most seven iterations. The number of rows per group is bounded by a constant.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from veleta.llm.arrays import lengths_to_offsets
from veleta.llm.frames import PassthroughColumns, with_prefix_sums
from veleta.sources.scratch import materialize

# New sequences are filled from blocks of this many pieces; each block may leave one underfilled.
NEW_SEQUENCE_BLOCK_SIZE = 1 << 16


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add `sequence_id` and `offset`, placing each sequence's pieces contiguously from offset 0.

    All rows are packed, including duplicates. Pieces of equal length are interchangeable, and
    sequence IDs are arbitrary. Raises ValueError if a length is null or outside [1, `capacity`].
    """
    passthrough = PassthroughColumns(pieces)
    indexed = materialize(
        passthrough.rows.withColumn("item", monotonically_increasing_id())
    )
    items = indexed.select(
        "item", col(passthrough[length_col]).cast("long").alias("length")
    )
    size = col("length")
    if not items.filter(size.isNull() | ~size.between(1, capacity)).isEmpty():
        raise ValueError(f"Every {length_col} must be from 1 to {capacity}")

    # No two pieces longer than half the capacity can share a sequence.
    initial_columns = {
        "sequence_id": col("item"),
        "offset": expr("0L"),
        "gap": capacity - size,
    }
    step_results = [items.filter(2 * size > capacity).withColumns(initial_columns)]
    pending = items.filter(2 * size <= capacity)
    while (length_range := pending.agg(F.min(size), F.max(size)).first())[0]:
        min_length, max_length = length_range
        gaps = (
            step_results[-1]
            .filter(col("gap") >= min_length)
            .select("sequence_id", "gap")
        )
        best_fit = materialize(_assign_best_fit(pending, gaps, min_length, max_length))
        unmatched = best_fit.filter(col("sequence_id").isNull())
        is_long = size > 2 * max_length / 3 - capacity / 64
        new_assignments = _assign_new_sequences(unmatched.filter(is_long), capacity)
        matched = best_fit.filter(col("sequence_id").isNotNull()).drop("rank")
        step_results.append(
            materialize(
                _append_pieces(gaps, matched.unionByName(new_assignments), capacity)
            )
        )
        pending = unmatched.filter(~is_long).select("item", "length")

    assignments = reduce(DataFrame.unionByName, step_results).select(
        "item", "sequence_id", "offset"
    )
    return passthrough.restore(
        indexed.join(assignments, "item"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per sequence.

    Each row holds the concatenated `ids` and the start `offsets` of its pieces.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces)
    offsets = col("parts.offset").alias("offsets")
    return grouped.select("sequence_id", concatenated_ids.alias("ids"), offsets)


def _assign_best_fit(
    pending: DataFrame, gaps: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    """Assign each piece its best-fit `sequence_id`, or else a `rank` among the unmatched pieces."""
    # Split each gap into one slot per maximum-length piece it can hold, plus one for the remainder,
    # so it can accept several pieces in one iteration without overflowing.
    full_slots = struct(
        col("gap").alias("length"), expr(f"gap div {max_length}").alias("slots")
    )
    remainder_slot = struct(
        (col("gap") % max_length).alias("length"), lit(1).alias("slots")
    )
    slots = gaps.select("sequence_id", inline(array(full_slots, remainder_slot)))
    slots = slots.filter((col("slots") > 0) & (col("length") >= min_length))
    combined = slots.unionByName(
        pending.withColumn("slots", lit(-1)), allowMissingColumns=True
    )
    sort_keys = [desc("length"), desc("slots"), "item", "sequence_id"]
    events = with_prefix_sums(combined, sort_keys, height=col("slots"))

    is_piece = col("slots") < 0
    height = col("height")
    # Avoid exploding slots below the lowest stack level that any piece reaches.
    min_level = events.filter(is_piece).agg(F.min(height)).first()[0]
    top = when(is_piece, height).otherwise(height + col("slots"))
    bottom = when(is_piece, height).otherwise(greatest(height + 1, lit(min_level)))
    stack = events.filter(top >= min_level).withColumn(
        "level", explode(sequence(bottom, top))
    )
    # Within a level, slots and pieces alternate, at most once per length.
    level_window = Window.partitionBy("level").orderBy(*sort_keys)
    return (
        stack.withColumn("sequence_id", lag("sequence_id").over(level_window))
        .filter(is_piece)
        .select("item", "length", "sequence_id", (-col("level")).alias("rank"))
    )


def _assign_new_sequences(ranked: DataFrame, capacity: int) -> DataFrame:
    """Fill new sequences by next fit in rank order, using each one's first `item` as its ID."""

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank").select(["item", "length"])
        offsets = lengths_to_offsets(block["length"].to_numpy())
        next_start = np.searchsorted(offsets, offsets + capacity, "right") - 1
        starts = [0]
        while starts[-1] < len(block):
            starts.append(next_start[starts[-1]])
        first_piece_indices = np.repeat(starts[:-1], np.diff(starts))
        return block.append_column(
            "sequence_id", block["item"].take(first_piece_indices)
        )

    blocks = ranked.groupBy(expr(f"rank div {NEW_SEQUENCE_BLOCK_SIZE}"))
    return blocks.applyInArrow(pack_block, "item long, length long, sequence_id long")


def _append_pieces(gaps: DataFrame, assigned: DataFrame, capacity: int) -> DataFrame:
    """Compute each assigned piece's `offset` and set the new `gap` on each sequence's last row."""
    # Represent a sequence's existing contents as one row with a null `item`, which sorts first.
    existing = gaps.select("sequence_id", (capacity - col("gap")).alias("length"))
    sequence_window = Window.partitionBy("sequence_id").orderBy("item")
    running_length = F.sum("length").over(sequence_window)
    gap = when(lead("length").over(sequence_window).isNull(), capacity - running_length)
    combined = assigned.unionByName(existing, allowMissingColumns=True)
    return combined.withColumns({"offset": running_length - col("length"), "gap": gap})
