"""Column expressions used across the operators; all are built-in Spark SQL."""

from sightline.functions.columns import (
    ascending,
    descending,
    epoch_seconds_to_time,
    salt,
    seconds_between,
    utc_date,
)
from sightline.functions.json import FieldRule, json_field_type, json_is_object

__all__ = [
    "FieldRule",
    "ascending",
    "descending",
    "epoch_seconds_to_time",
    "json_field_type",
    "json_is_object",
    "salt",
    "seconds_between",
    "utc_date",
]
