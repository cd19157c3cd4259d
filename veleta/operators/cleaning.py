"""Row-level cleaning. Each step works on whatever columns a batch has and needs no shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnan, lit, raise_error
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField

from veleta.functions.clock import parse_timestamp_ntz
from veleta.functions.numeric import nan_as_null, truncated
from veleta.schemas import DOUBLE, LONG, NO_DATA, PROCESSED_NAMES, TEXT, INTEGER_COLUMNS


class UnparseableTimeError(ValueError):
    """Raised when raw rows contain a missing or malformed timestamp."""


def columns_of_type(rows: DataFrame, *data_types: DataType) -> list[str]:
    """Return the names of the columns that have one of the given types."""
    return [field.name for field in rows.schema if field.dataType in data_types]


def is_missing(field: StructField) -> Column:
    """Return whether a column's value is null or NaN."""
    value = col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNull() | isnan(value)
    return value.isNull()


def rename(rows: DataFrame, names: Mapping[str, str] = PROCESSED_NAMES) -> DataFrame:
    """Rename existing columns in a single case-sensitive pass.

    `withColumnsRenamed` would ignore case and chain the renames.
    """
    return rows.toDF(*[names.get(column, column) for column in rows.columns])


def fill_numbers(rows: DataFrame, value: int = 0) -> DataFrame:
    """Fill null and NaN in every double and long column."""
    return rows.fillna(value, subset=columns_of_type(rows, DOUBLE, LONG))


def fill_text(rows: DataFrame, value: str = NO_DATA) -> DataFrame:
    """Fill nulls in every string column, including key columns."""
    return rows.fillna(value, subset=columns_of_type(rows, TEXT))


def clean(raw: DataFrame) -> DataFrame:
    """Rename raw columns to their processed names and fill missing values."""
    return raw.transform(rename).transform(fill_numbers).transform(fill_text)


def nans_as_nulls(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return rows.withColumns(
        {name: nan_as_null(name) for name in columns_of_type(rows, DOUBLE)}
    )


def parse_time(rows: DataFrame, column: str = "time_utc") -> DataFrame:
    """Parse ISO strings as TIMESTAMP_NTZ. Invalid values fail the job regardless of ANSI mode."""
    text = col(column)
    parse_error = raise_error(concat_ws(" ", lit(f"Unparseable {column}:"), text))
    return rows.withColumn(column, coalesce(parse_timestamp_ntz(text), parse_error))


def require_parseable_time(raw: DataFrame, column: str = "time") -> None:
    """Raise `UnparseableTimeError` with a count and an example if `parse_time` would fail."""
    unparseable = raw.filter(parse_timestamp_ntz(col(column)).isNull())
    count, example = unparseable.agg(F.count("*"), F.min(column)).first()
    if count:
        raise UnparseableTimeError(
            f"{count} rows have an unparseable {column}, such as {example!r}"
        )


def format_time(rows: DataFrame, column: str = "time_utc") -> DataFrame:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS. A string column is left unchanged."""
    return rows.withColumn(column, col(column).cast("string"))


def truncate(rows: DataFrame, columns: Sequence[str] = INTEGER_COLUMNS) -> DataFrame:
    """Truncate the integer-valued measures to longs."""
    return rows.withColumns({name: truncated(name) for name in columns})


def union_by_name(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name.

    Missing columns are filled with null, longs widen to doubles where the schemas differ, and NaN
    becomes null.
    """
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )
    return nans_as_nulls(combined)
