"""Record parsers for member JSON lines and pipe-separated student lines.

Members are JSON objects with ``id, name, age, salary, address{city, state},
favorite_numbers``.  They are parsed with a declared record schema rather than
inference: inference costs a full extra pass over the data and changes column
types between inputs (``age`` becomes a number when no record holds it as
text).  ``age`` is declared as text, so a JSON number keeps its token text
(``57`` reads as ``'57'``).  A line that is not one JSON object keeps its text
in ``_corrupt_record`` with every other field null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from clickstats.functions.text import INT_TEXT, int_or_null, is_int_text, split_all

MEMBER_SCHEMA = (
    "_corrupt_record STRING, address STRUCT<city: STRING, state: STRING>, age STRING, "
    "favorite_numbers ARRAY<BIGINT>, id BIGINT, name STRING, salary BIGINT"
)
MEMBER_COLUMNS = ["_corrupt_record", "address", "age", "favorite_numbers", "id", "name", "salary"]
STUDENT_SCHEMA = "id BIGINT, name STRING, phone STRING, email STRING"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def _one_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object, as far as its ends and what follows the object show."""
    ends = text.rlike(r"^\s*\{(?s:.*)\}\s*\z")
    # JSON parsers stop after the first object.  A second one on the line makes a list of
    # two, or no list at all; only lines that look like it are parsed for that.
    two = text.rlike(r"\}\s*(,\s*)?[^\s,}\]\"]")
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1
    return ends & F.when(two, F.coalesce(alone, F.lit(False))).otherwise(True)


def further_fields(lines: DataFrame, col: str = "value") -> StructType:
    """The keys of all lines' objects that members don't declare, with their inferred types."""
    objects = lines.where(_one_object(F.col(col))).select(F.try_parse_json(col).alias("v"))
    found = objects.agg(F.schema_of_variant_agg("v")).first()[0]
    if not found.startswith("OBJECT<"):
        return StructType()
    for pattern, name in ((r"\bOBJECT<", "STRUCT<"), (r"\bDECIMAL\(\d+, ?\d+\)", "DOUBLE"), (r"\b(VOID|VARIANT)\b", "STRING")):
        found = re.sub(pattern, name, found)
    return StructType([f for f in DataType.fromDDL(found) if f.name not in MEMBER_COLUMNS])


def parse_members(lines: DataFrame, col: str = "value", further: StructType | None = None) -> DataFrame:
    """Every JSON line as a member row (malformed lines: fields null, text kept).

    ``further`` fields become columns too; all columns are in name order.  A key that
    differs from another only in case gets a number behind its name, as ``Name_2``."""
    text = F.when(F.col(col).isNull() | _one_object(F.col(col)), F.col(col)).otherwise(F.lit("{"))
    schema = StructType([*DataType.fromDDL(f"STRUCT<{MEMBER_SCHEMA}>"), *(further or [])])
    names: list[str] = []
    for field in schema:
        taken, name, number = {x.lower() for x in names}, field.name, 2
        while name.lower() in taken:
            name, number = f"{field.name}_{number}", number + 1
        names.append(name)
    # By position, as Spark looks names up without regard to case.
    parsed = lines.select(F.col(col), F.inline(F.array(F.from_json(text, schema, _JSON_OPTIONS)))).toDF("_line", *names)
    kept = F.when(F.col("_corrupt_record").isNotNull(), F.col("_line")).alias("_corrupt_record")
    return parsed.select(kept, *[F.col(f"`{x.replace('`', '``')}`") for x in sorted(names) if x != "_corrupt_record"])


def well_formed(members: DataFrame) -> DataFrame:
    return members.where(F.col("_corrupt_record").isNull())


def whole_number(text: Column) -> Column:
    """A JSON number or digit text that is a whole number, as BIGINT; else null."""
    return F.when(text.rlike(INT_TEXT), int_or_null(text))


def with_age_number(members: DataFrame) -> DataFrame:
    return members.withColumn("age_num", whole_number(F.col("age")))


def parse_students(lines: DataFrame, col: str = "value") -> DataFrame:
    """Pipe-separated ``id|name|phone|email`` lines as typed rows.

    All fields are kept (trailing empty ones too) and text is kept exactly;
    lines that are empty, have fewer than four fields or a non-integer id are
    skipped.  Extra fields are ignored.
    """
    f = split_all(F.col(col), "|")
    ok = (F.col(col) != "") & (F.size(f) >= 4) & is_int_text(F.get(f, 0))
    return lines.where(ok).select(
        F.get(f, 0).try_cast("bigint").alias("id"),
        F.get(f, 1).alias("name"),
        F.get(f, 2).alias("phone"),
        F.get(f, 3).alias("email"),
    )
