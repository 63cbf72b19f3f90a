"""JSON-LD values as Spark variants: entity lists, declared types and truthy field strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def block_objects(text: Column) -> Column:
    """The objects of one JSON text: a top-level array is flattened one level; non-objects are dropped."""
    v = F.try_parse_json(text)
    items = F.when(vtype(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>")).otherwise(F.array(v))
    return F.filter(items, lambda e: vtype(e).startswith("OBJECT"))


def declared_types(entity: Column) -> Column:
    """@type as a list of lower-cased strings; non-string members rendered as compact JSON."""
    t = field(entity, '$["@type"]')

    def member(x: Column) -> Column:
        return F.lower(F.when(vtype(x) == "STRING", as_string(x)).otherwise(F.to_json(x)))

    return (
        F.when(vtype(t) == "STRING", F.array(F.lower(as_string(t))))
        .when(vtype(t).startswith("ARRAY"), F.transform(F.try_variant_get(t, "$", "array<variant>"), member))
        .otherwise(F.array().cast("array<string>"))
    )


def truthy_string(v: Column) -> Column:
    """A value as a string when it is truthy; null for missing, null, false, 0, '', [] and {}.

    Strings are kept unchanged, integral numbers print without a fraction,
    true prints as 'true', arrays and objects as compact JSON.
    """
    t = vtype(v)
    s = as_string(v)
    number = F.try_variant_get(v, "$", "double")
    whole = F.when(number == F.floor(number), F.try_variant_get(v, "$", "decimal(38,0)").cast("string"))
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit("true")))
        .when(t == "STRING", F.when(s != "", s))
        .when(t.startswith("ARRAY"), F.when(F.size(F.try_variant_get(v, "$", "array<variant>")) > 0, F.to_json(v)))
        .when(t.startswith("OBJECT"), F.when(t != "OBJECT<>", F.to_json(v)))
        .otherwise(F.when(number != 0, F.coalesce(whole, s)))
    )
