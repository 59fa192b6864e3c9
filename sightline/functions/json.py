"""JSON checks on a string column, done with Spark's VARIANT type.

``try_parse_json`` parses each payload once inside the JVM; the JSON type of
each field then comes from ``schema_of_variant``. This tells a JSON integer
from the same digits sent as a string, which a schema-driven ``from_json``
cannot do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = "BIGINT"
STRING = "STRING"


@dataclass(frozen=True)
class FieldRule:
    """A payload field: its name, JSON type, Spark type and whether it is required."""

    name: str
    json_type: str
    spark_type: str
    required: bool


def json_is_object(variant: Column) -> Column:
    """The parsed value is a JSON object (not an array or a scalar)."""
    return F.startswith(F.schema_of_variant(variant), F.lit("OBJECT"))


def json_field(variant: Column, name: str) -> Column:
    """The field ``name`` of an object as a variant; SQL null when absent."""
    return F.variant_get(variant, f"$.{name}", "variant")


def json_field_type(variant: Column, name: str) -> Column:
    """JSON type name of a field: ``BIGINT``, ``STRING``, ``VOID`` (JSON null), ...

    SQL null when the field is absent.
    """
    return F.schema_of_variant(json_field(variant, name))
