"""Row-wise map, flat map and filter with user-supplied functions.

Each function receives the row as a single struct column. Functions built from column expressions
run in the JVM and benefit from column pruning. Logic that column expressions cannot represent can
be passed as a ``pandas_udf`` or an Arrow ``udf``, which are called the same way.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

RowFunction = Callable[[Column], Column]


def map_rows(df: DataFrame, func: RowFunction, schema: StructType | str) -> DataFrame:
    """Map each row to one output row. ``func`` returns a struct with fields in ``schema`` order."""
    record = func(_whole_row(df)).cast(_struct_type(schema))
    return df.select(record.alias("record")).select("record.*")


def flat_map_rows(
    df: DataFrame, func: RowFunction, schema: StructType | str
) -> DataFrame:
    """Map each row to zero or more output rows. ``func`` returns an array of structs."""
    return df.select(
        F.inline(func(_whole_row(df)).cast(ArrayType(_struct_type(schema))))
    )


def filter_rows(df: DataFrame, predicate: RowFunction) -> DataFrame:
    """Return rows for which ``predicate`` is true; null is treated as false."""
    return df.where(predicate(_whole_row(df)))


def _whole_row(df: DataFrame) -> Column:
    return F.struct(*df.columns)


def _struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
