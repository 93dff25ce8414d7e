"""Typed field access into JSON payloads, evaluated in the JVM via VARIANT.

Values are taken only when their JSON type matches the column: a quoted number
or the string "Infinity" in a numeric field gives NULL, as does an object where
text is expected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bourse.functions.columns import col

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def parse(body) -> Column:
    """Parse text into a VARIANT; invalid JSON gives NULL.

    The parser stops after the first value, so what follows is found by reading
    the body once as the only element of an array and once as an object's value.
    Text that goes on behind a closing bracket fits at most one of the two.
    """
    text = col(body)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"body":'), text, F.lit("}")))
    element = lambda i: F.try_variant_get(in_array, f"$[{i}]", "variant")
    return F.when(element(1).isNull() & in_object.isNotNull(), element(0))


def is_object(v) -> Column:
    return F.coalesce(F.schema_of_variant(col(v)).startswith("OBJECT"), F.lit(False))


def field_type(v, key: str) -> Column:
    """The JSON type of ``$.key`` ('STRING', 'BIGINT', 'DECIMAL(p,s)', 'VOID' for null...)."""
    return F.schema_of_variant(F.try_variant_get(col(v), f"$.{key}", "variant"))


def text_field(v, key: str) -> Column:
    return F.when(field_type(v, key) == "STRING", F.try_variant_get(col(v), f"$.{key}", "string"))


def integer_field(v, key: str) -> Column:
    return F.when(field_type(v, key).isin(_INTEGER_TYPES), F.try_variant_get(col(v), f"$.{key}", "bigint"))


def number_field(v, key: str) -> Column:
    t = field_type(v, key)
    numeric = t.isin(_INTEGER_TYPES + ["DOUBLE", "FLOAT"]) | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(col(v), f"$.{key}", "double"))


def has_value(v, key: str) -> Column:
    """True when ``$.key`` is present and not JSON null."""
    t = field_type(v, key)
    return t.isNotNull() & (t != "VOID")
