"""Schemas written as simple column lists ("name type, name type, ...").

Parsing them here needs no running Spark session, so schemas can be module
constants.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "long": LongType(),
    "int": IntegerType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
}
_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")


def _type(name: str) -> DataType:
    m = _DECIMAL.fullmatch(name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _TYPES[name]


def schema(columns: str) -> StructType:
    """A StructType from "name type, ..." (simple types and decimal(p,s))."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, kind = part.strip().split(None, 1)
        fields.append(StructField(name, _type(kind.strip().lower())))
    return StructType(fields)
