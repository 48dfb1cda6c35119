"""JSON text handling on the ``VARIANT`` type.

Text is parsed once per row with ``try_parse_json``; invalid text gives NULL
instead of failing the job. Field access on the parsed value is then cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def parse_json_or_null(text: Column | str) -> Column:
    """Parsed ``VARIANT`` of JSON text, NULL when the text is NULL or not exactly one valid JSON value.

    The parser stops after the first value, so the text must also parse as the only item of an array and as the only
    member of an object: text after the value breaks one of the two. Of repeated keys in an object the last one counts.
    """
    c = F.col(text) if isinstance(text, str) else text
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    in_array = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(c))


def is_container(value: Column) -> Column:
    """True when a ``VARIANT`` holds a JSON object or array."""
    kind = F.schema_of_variant(value)
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def json_scalar_text(value: Column) -> Column:
    """Text of a JSON scalar held in a ``VARIANT``.

    Strings come back unquoted, numbers and booleans as their JSON text. JSON
    null, objects and arrays give NULL, as a scalar extraction should.
    """
    return F.when(
        value.isNotNull() & ~F.is_variant_null(value) & ~is_container(value),
        F.try_variant_get(value, "$", "string"),
    )


def field(value: Column, name: str) -> Column:
    """Member ``name`` of a JSON object held in a ``VARIANT`` (as ``VARIANT``)."""
    return F.try_variant_get(value, f"$.{name}", "variant")
