"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
)

from veleta.llm.arrays import SLICE_BYTES, lengths_to_offsets, iter_slices
from veleta.sources.scratch import materialize

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

Kernel = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


class PassthroughColumns:
    """Temporary aliases for input columns, to avoid name collisions with intermediate columns."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self.aliases = [f"carried_{index}" for index in range(len(self._names))]
        self.rows = df.toDF(*self.aliases)

    def __getitem__(self, name: str) -> str:
        """Return the alias of an input column, matching its name case-insensitively."""
        return self.aliases[
            [col_name.lower() for col_name in self._names].index(name.lower())
        ]

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the input columns and append `added_cols`, which replace any of the same name."""
        alias_pairs = zip(self.aliases, self._names)
        restored_cols = [
            col(alias).alias(name)
            for alias, name in alias_pairs
            if name.lower() not in added_cols
        ]
        return df.select(*restored_cols, *added_cols)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def apply_text_kernel(
    text: Column | str, kernel: Kernel, return_type: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `kernel` to each partition in size-bounded slices, returning one value per text."""

    @arrow_udf(return_type)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel(
            texts for batch in batches for texts in iter_slices(batch, slice_bytes)
        )

    return run_kernel(sanitize_text(text))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    passthrough = PassthroughColumns(df)
    with_struct_df = df.select("*", struct_col).toDF(*passthrough.aliases, "fields")
    field_names = with_struct_df.schema["fields"].dataType.names
    return passthrough.restore(
        with_struct_df.select(*passthrough.aliases, "fields.*"), *field_names
    )


def partition_prefix_sums(**amounts: Column) -> Column:
    """Return a struct with the exclusive prefix sum of each amount within its partition."""
    names = list(amounts)

    @arrow_udf(", ".join(f"{name} long" for name in names))
    def compute_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_totals = np.zeros((len(names), 1), np.int64)
        for batch in batches:
            sums = running_totals + [
                lengths_to_offsets(field.to_numpy()) for field in batch.flatten()
            ]
            running_totals = sums[:, -1:]
            yield pa.StructArray.from_arrays(list(sums[:, :-1]), names)

    fields = [amount.cast("long").alias(name) for name, amount in amounts.items()]
    return compute_prefix_sums.asNondeterministic()(struct(*fields))


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add the global exclusive prefix sum of each amount, ordered by `order_by`.

    Range partitions are summed in parallel, then their totals are collected to the driver to
    compute each partition's offset. `order_by` should uniquely identify rows, since ties cannot
    be split across partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_sums_df = with_struct_fields(sorted_df, partition_prefix_sums(**amounts))
    materialized_df = materialize(
        local_sums_df.withColumn("range", spark_partition_id())
    )
    sum_exprs = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    totals = {
        row["range"]: row
        for row in materialized_df.groupBy("range").agg(*sum_exprs).collect()
    }

    def get_partition_offset(name: str) -> Column:
        partition_totals = [
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        ]
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(partition_totals, initial=0)
        )
        return expr(f"array({offsets_sql})")[col("range")]

    global_sums = {name: col(name) + get_partition_offset(name) for name in amounts}
    return materialized_df.withColumns(global_sums).drop("range")
