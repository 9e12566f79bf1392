"""Which fields JSON documents hold, found without a declared schema."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, DoubleType, StructType


def _type_name(found: DataType) -> str:
    if isinstance(found, ArrayType):
        return f"array<{_type_name(found.elementType)}>"
    if isinstance(found, StructType):
        return "struct"
    # Whole numbers beyond 64 bits are read as decimals.
    return "double" if isinstance(found, (DoubleType, DecimalType)) else found.simpleString()


def _fields(record: StructType, parent: Column | None = None, prefix: str = "") -> Iterator[tuple[str, str, Column]]:
    for field in record:
        value = F.col(f"`{field.name.replace('`', '``')}`") if parent is None else parent.getField(field.name)
        yield prefix + field.name, _type_name(field.dataType), value
        if isinstance(field.dataType, StructType):
            yield from _fields(field.dataType, value, f"{prefix}{field.name}.")


def field_catalog(spark: SparkSession, path: str) -> DataFrame:
    """One row per field of the JSON documents under ``path``: its dotted path, type and how many records fill it.

    Documents may span many lines and hold one record or an array of them.  The type
    covers the values of all records: values of different kinds make it text.  Fields
    whose names differ in case only are different fields.  A file that isn't JSON
    raises an error.  A field that only ever holds ``{}`` isn't seen.
    """
    # A session of its own: the caller's settings stay as they are.
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    records = session.read.json(path, multiLine=True, mode="FAILFAST", recursiveFileLookup=True)
    fields = list(_fields(records.schema))
    counts = records.agg(F.count(F.lit(1)), *[F.count(value) for _, _, value in fields]).first() if fields else [0]
    return spark.createDataFrame(
        [(name, kind, filled, counts[0]) for (name, kind, _), filled in zip(fields, counts[1:], strict=True)],
        "path string, type string, filled long, records long")
