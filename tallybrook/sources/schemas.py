"""Table schemas declared in JSON, as a list of field names, types and modes."""

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The type names that a declaration may use.
FIELD_TYPES = {
    "STRING": StringType(),
    "BYTES": BinaryType(),
    "INT64": LongType(),
    "INTEGER": LongType(),
    "FLOAT64": DoubleType(),
    "FLOAT": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BOOL": BooleanType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
    "TIMESTAMP": TimestampType(),
}
FIELD_MODES = ("NULLABLE", "REQUIRED", "REPEATED")


def parse_schema(declaration: str) -> StructType:
    """Read ``{"fields": [{"name": "mean", "type": "FLOAT64", "mode": "REQUIRED"}]}``."""
    fields = [_parse_field(entry) for entry in json.loads(declaration)["fields"]]
    if not fields or len({field.name.lower() for field in fields}) < len(fields):
        raise ValueError("a schema needs at least one field, and no name twice")
    return StructType(fields)


def _parse_field(entry: dict[str, str]) -> StructField:
    name = entry["name"]
    type_name = entry["type"].upper()
    mode = entry.get("mode", "NULLABLE").upper()
    if type_name not in FIELD_TYPES:
        raise ValueError(f"field {name} has the unknown type {type_name}")
    if mode not in FIELD_MODES:
        raise ValueError(f"field {name} has the unknown mode {mode}")
    data_type = FIELD_TYPES[type_name]
    if mode == "REPEATED":
        data_type = ArrayType(data_type)
    return StructField(name, data_type, nullable=mode != "REQUIRED")


def is_incomplete(schema: StructType) -> Column:
    """Whether a required field is null, as plain tests that a scan can apply itself."""
    gaps = (F.isnull(field.name) for field in schema if not field.nullable)
    return reduce(or_, gaps, F.lit(False))


def first_missing_field(schema: StructType) -> Column:
    """The name of a row's first required field that is null, or null if the row is complete."""
    required = [field.name for field in schema if not field.nullable]
    gaps = [F.when(F.isnull(name), F.lit(name)) for name in required]
    return F.coalesce(*gaps, F.lit(None).cast("string"))


def required(name: str) -> Column:
    """A column's value, failing the job where it is null."""
    return F.coalesce(name, F.raise_error(F.lit(f"required field {name} is null")))
