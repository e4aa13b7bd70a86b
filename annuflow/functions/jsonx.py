"""JSON helpers over the VARIANT type: one parse per value, then typed lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Follows the text inside an array, to tell one whole JSON value from a value with more text behind it.
END_MARK = "~end~"


def with_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add column ``out``: ``text`` parsed once into a VARIANT, NULL unless it is one JSON value."""
    raw = f"_{out}_raw"
    return df.withColumn(raw, _marked(F.col(text))).withColumn(out, _only_value(F.col(raw))).drop(raw)


def one_value(text: Column) -> Column:
    """``text`` as a VARIANT, NULL unless it is one JSON value; white space around it is fine."""
    return F.transform(F.array(_marked(text)), _only_value)[0]


def _marked(text: Column) -> Column:
    """The parser stops after the first complete value, so ``text`` is parsed as the first item of an array."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def _only_value(items: Column) -> Column:
    """The first item when the marker follows it and ends the array."""
    alone = (F.try_variant_get(items, "$[1]", "string") == END_MARK) & F.try_variant_get(items, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(items, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (NULL-safe: false for SQL NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))
