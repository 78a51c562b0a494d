"""JSON payload access on the JVM side.

Payloads are decoded once into Spark's VARIANT type (``try_parse_json``), which keeps
numbers as exact decimals; fields are then pulled out with ``try_variant_get`` so that a
mistyped field becomes null on its own without nulling its neighbours.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type wide enough to hold a payload amount before it is rounded to two places.
WIDE_DECIMAL = "decimal(38,10)"
LARGEST = Decimal(10 ** 28 - 1)


def parse(text: Column | str) -> Column:
    """Decode JSON text to VARIANT; invalid JSON gives null."""
    return F.try_parse_json(text)


def is_object_text(text: Column | str) -> Column:
    """True when (already valid) JSON text is an object, judged by its first token."""
    return F.regexp_like(F.col(text) if isinstance(text, str) else text, F.lit(r"^\s*\{"))


def is_object(value: Column) -> Column:
    """True when a VARIANT value is a JSON object."""
    return F.startswith(F.schema_of_variant(value), F.lit("OBJECT"))


def field(value: Column, name: str) -> Column:
    """One top-level field as VARIANT (null when absent)."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def is_string(value: Column, name: str) -> Column:
    """True when the field is present and holds a JSON string."""
    return F.coalesce(F.schema_of_variant(field(value, name)) == F.lit("STRING"), F.lit(False))


def text(value: Column, name: str) -> Column:
    """A field as text: strings unescaped, numbers and booleans in their JSON spelling."""
    return F.try_variant_get(value, f"$.{name}", "string")


def string(value: Column, name: str) -> Column:
    """A field only when it is a JSON string, kept exactly; otherwise null."""
    return F.when(is_string(value, name), text(value, name))


def integer(value: Column, name: str) -> Column:
    """A JSON integer or text holding one; anything else is null."""
    kind = F.schema_of_variant(field(value, name))
    own = text(value, name)
    return F.when((kind == "BIGINT") | (kind == "STRING") & F.regexp_like(own, F.lit(r"^\s*[+-]?\d+\s*$")), own.try_cast("int"))


def decimal(value: Column, name: str, kind: str) -> Column:
    """A JSON number or numeric text, read once as the type ``kind``; null where it doesn't fit.

    The number's own digits are read, so no narrower or wider type rounds it first.
    """
    return F.when(F.schema_of_variant(field(value, name)) != "BOOLEAN", text(value, name).try_cast(kind))


def wide_decimal(value: Column, name: str) -> Column:
    """A JSON number or numeric text before it is rounded; one too long for the type counts as the largest of its sign."""
    beyond = F.signum(decimal(value, name, "double")).cast("decimal(1,0)") * F.lit(LARGEST)
    return F.coalesce(decimal(value, name, WIDE_DECIMAL), beyond.cast(WIDE_DECIMAL))


def to_text(value: Column) -> Column:
    """Encode VARIANT back to JSON text (non-ASCII unescaped, nulls kept)."""
    return F.to_json(value)
