"""Strict JSON parsing that returns null on malformed input instead of failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def with_json_object(
    df: DataFrame, text: str, schema: str, output_col: str, *, coerce: bool = False
) -> DataFrame:
    """Parse column ``text`` into the struct ``output_col``, which is null unless the input is exactly one JSON object.

    Fields of the wrong type become null. With ``coerce`` they are cast where possible, and an invalid array
    element becomes null without nulling the whole array.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in a two-element
    array and accepted only if the parser reaches the second element, a sentinel holding the text's hash.
    ``from_json`` also reports type mismatches and syntax errors the same way, so the few corrupt records fall back
    to the slower variant parser to distinguish the two.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit('{"pair":['),
        F.col(text),
        F.lit(',{"seal":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    wrapper_schema = f"pair ARRAY<STRUCT<{schema}, seal BIGINT>>"

    def has_sentinel(pair: Column) -> Column:
        return F.get(pair, 1)["seal"] == sentinel

    json_pair = F.col(output_col)["pair"]
    is_valid = F.col(output_col)["flawed"].isNull()
    variant_pair = F.try_variant_get(
        F.try_parse_json(wrapped_json), "$", f"STRUCT<{wrapper_schema}>"
    )["pair"]
    pair = F.when(is_valid & has_sentinel(json_pair), json_pair).when(
        has_sentinel(variant_pair), variant_pair if coerce else json_pair
    )
    parsed_df = df.withColumn(
        output_col,
        optimization_barrier(
            F.from_json(
                wrapped_json, f"{wrapper_schema}, flawed STRING", _STRICT_JSON_OPTIONS
            )
        ),
    )
    return parsed_df.withColumn(output_col, optimization_barrier(F.get(pair, 0)))


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer doesn't inline it into every downstream filter."""
    return F.explode(F.array(value))


def as_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, returning null if it is invalid."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint"))


def as_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for anything else, including ``NaN`` and ``1d``."""
    return F.when(
        text.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"),
        text.try_cast("double"),
    )


def is_finite(number: Column) -> Column:
    """Check whether a double is neither ``NaN`` nor infinite."""
    return F.abs(number) < float("inf")
