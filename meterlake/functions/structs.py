"""Helpers for building struct and array columns."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_struct(fields: Mapping[str, object]) -> Column:
    """Build a struct from a mapping of field names to columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def array_literal(values: list, array_type: str) -> Column:
    """Build a constant array from one JSON literal, since `lit` sends each element separately."""
    return F.from_json(F.lit(json.dumps(values)), array_type)
