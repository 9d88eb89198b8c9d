"""Strict reading of JSON text into Variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_text(text: Column) -> Column:
    """The Variant of text that is one JSON value and nothing else.

    Spark's parser stops after the first value, so the text is read as the
    first element of an array whose second element closes it: anything that
    follows the value moves or removes that end. The end is a digest of the
    text, which the text cannot contain. Invalid UTF-8 and null give null.
    """
    end = F.sha2(text, 256)
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    closed = F.try_variant_get(framed, "$[1]", "string") == end
    alone = F.try_variant_get(framed, "$[2]", "variant").isNull()
    return F.when(F.is_valid_utf8(text) & closed & alone, F.try_variant_get(framed, "$[0]", "variant"))


def is_json_object(value: Column) -> Column:
    """True for a Variant that is a JSON object: only those cast to a struct."""
    return F.try_variant_get(value, "$", "struct<_probe:variant>").isNotNull()
