"""The archive as one typed table with every field its records have.

No field is named in advance: the schema comes from the records themselves, in
one distributed pass, so a field added by the service appears with the next load.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE, DECIMAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType), (T.DecimalType, T.DoubleType, T.FloatType)
REPORT = "field string, type string, element string"


def infer_fields(records: DataFrame, rec: str = "rec") -> T.StructType:
    """The fields of all parsed records; those without a common type are VARIANT, those without a value VOID."""
    text = records.agg(F.schema_of_variant_agg(rec)).first()[0]
    # Names that could be mistaken for a type stand in backquotes.
    ddl = re.sub("`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], text)
    found = T.DataType.fromDDL(ddl)
    return found if isinstance(found, T.StructType) else T.StructType()


def type_name(kind: T.DataType) -> str:
    """BIGINT, DOUBLE, BOOLEAN, STRUCT, ARRAY, or STRING for text, mixed values and none."""
    for name, kinds in (("BIGINT", WHOLE), ("DOUBLE", DECIMAL), ("BOOLEAN", T.BooleanType), ("STRUCT", T.StructType), ("ARRAY", T.ArrayType)):
        if isinstance(kind, kinds):
            return name
    return "STRING"


def column_type(kind: T.DataType, stored: bool) -> str:
    """The type that holds a field's values, as DDL. An object without fields is kept as JSON text.

    Stored names are unique whatever their case; the second of two gets a number.
    """
    name = type_name(kind)
    if name == "ARRAY":
        return f"ARRAY<{column_type(kind.elementType, stored)}>"
    if name != "STRUCT":
        return name
    names = stored_names(kind) if stored else kind.names
    fields = [f"`{n.replace('`', '``')}`: {column_type(f.dataType, stored)}" for n, f in zip(names, kind.fields)]
    return f"STRUCT<{', '.join(fields)}>" if fields else "STRING"


def stored_names(fields: T.StructType) -> list[str]:
    taken, names = {n.lower() for n in fields.names}, []
    seen = set()
    for name in fields.names:
        new, number = name or "_", 2
        while new.lower() in seen or new != name and new.lower() in taken:
            new, number = f"{name}_{number}", number + 1
        seen.add(new.lower())
        names.append(new)
    return names


def typed_records(records: DataFrame, fields: T.StructType) -> DataFrame:
    """One row per whole record: its origin, delivery time and `record`, a struct of all fields."""
    exact = F.try_variant_get("rec", "$", column_type(fields, stored=False))
    return records.where(~F.col("corrupt")).select(
        "path", "byte_offset", "record_no", "delivered_at", exact.cast(column_type(fields, stored=True)).alias("record"))


def walk(fields: T.StructType, value: Column, pointer: str = "") -> Iterator[tuple[str, T.DataType, Column]]:
    """JSON Pointer, type and column of every field, also of nested objects."""
    for field, name in zip(fields.fields, stored_names(fields)):
        here = f"{pointer}/{field.name.replace('~', '~0').replace('/', '~1')}"
        yield here, field.dataType, value[name]
        if isinstance(field.dataType, T.StructType):
            yield from walk(field.dataType, value[name], here)


def field_report(table: DataFrame, fields: T.StructType) -> DataFrame:
    """field, type, element, filled, first_delivered, last_delivered of every field of the typed records.

    Each record lists the fields it fills, and these are counted before the
    shuffle, so that it moves a few rows per task.
    """
    found = list(walk(fields, F.col("record")))
    names = [(pointer, type_name(kind), type_name(kind.elementType) if type_name(kind) == "ARRAY" else None) for pointer, kind, _ in found]
    named = table.sparkSession.createDataFrame([(i, *n) for i, n in enumerate(names)], f"number int, {REPORT}")
    filled = F.array(*[F.when(value.isNotNull(), F.lit(i)) for i, (_, _, value) in enumerate(found)]).cast("array<int>")
    counts = table.select("delivered_at", F.explode(F.array_compact(filled)).alias("number")).groupBy("number").agg(
        F.count(F.lit(1)).alias("n"), F.min("delivered_at").alias("first_delivered"), F.max("delivered_at").alias("last_delivered"))
    return named.join(counts, "number", "left").select(
        "field", "type", "element", F.coalesce("n", F.lit(0)).cast("long").alias("filled"), "first_delivered", "last_delivered")
