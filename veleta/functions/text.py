"""Column expressions for URL parameter formatting and name normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    greatest,
    left,
    length,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    repeat,
    replace,
    substr,
    substring_index,
    trim,
    url_encode,
    when,
)


def query_value(text: Column) -> Column:
    """Form-encode a URL parameter, leaving only the RFC 3986 unreserved characters unescaped."""
    # Java's encoder differs from the RFC in these two characters.
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    return replace(encoded, lit("%7E"), lit("~"))


def plain_decimal(number: Column) -> Column:
    """Format a double as its shortest round-trip string, with a decimal point and no exponent."""
    number_str = number.cast("string")
    # Casting uses scientific notation for small and large numbers, and before Java 19 it can emit
    # more digits than needed. Coordinates usually give short strings, which have neither problem.
    is_short_decimal = ~number_str.contains("E") & (length(number_str) <= 16)
    sign = when(number < 0, "-").otherwise("")
    expanded = concat(
        sign, _scientific_to_decimal(_format_shortest_scientific(F.abs(number)))
    )
    return when(is_short_decimal, number_str).when(number.isNotNull(), expanded)


def _format_shortest_scientific(number: Column) -> Column:
    candidates = [format_string(f"%.{decimals}e", number) for decimals in (14, 15, 16)]
    return coalesce(
        *[
            when(candidate.cast("double") == number, candidate)
            for candidate in candidates
        ]
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    exponent = substring_index(scientific, "e", -1).cast("int")
    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    integer_length = greatest(exponent, lit(0)) + 1
    text = concat_ws(
        ".", left(padded, integer_length), substr(padded, integer_length + 1)
    )
    return regexp_replace(text, r"(?<=\d)0+$", "")


def folded_name(name: Column) -> Column:
    """Normalise a name: strip accents, lowercase, and collapse and trim whitespace."""

    # Spark has no built-in for Unicode normalisation.
    @pandas_udf("string")
    def to_nfd(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    unaccented = lower(regexp_replace(to_nfd(name), r"\p{M}", ""))
    return trim(regexp_replace(unaccented, r"(?U)\s+", " "))
