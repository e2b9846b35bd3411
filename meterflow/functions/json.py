"""Strict JSON type checks over parsed ``VARIANT`` values.

``from_json`` coerces a number into a string field and cannot tell a JSON
null from an absent key, so responses are parsed with ``try_parse_json`` and
checked by the type of each value.  A missing key reads as SQL NULL, a JSON
null as a variant whose type is ``VOID``.  Every predicate is null-safe and
returns false rather than null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def parse(text: Column) -> Column:
    """Parse JSON text into a variant; null when it is not valid JSON."""
    return F.try_parse_json(text)


def field(v: Column, path: str) -> Column:
    """Value at a JSON path, as a variant; SQL NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def as_array(v: Column) -> Column:
    """Elements of a JSON array, or null when ``v`` is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """Members of a JSON object as a map, or null when ``v`` is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_array(v: Column) -> Column:
    return as_array(v).isNotNull()


def is_object(v: Column) -> Column:
    return as_object(v).isNotNull()


def _type_is(v: Column, pattern: str, absent_ok: bool) -> Column:
    """One type lookup per value; an absent key reads as type 'ABSENT'."""
    kinds = f"^(ABSENT|{pattern})$" if absent_ok else f"^({pattern})$"
    return F.coalesce(vtype(v), F.lit("ABSENT")).rlike(kinds)


RECORD = "OBJECT<.*>|ARRAY<.*>"
STRING_TYPE = "STRING"
NUMBER = "TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\\(.*\\)"
BOOLEAN = "BOOLEAN"


def is_record(v: Column) -> Column:
    """An object or an array, the way a script's ``typeof x === 'object'`` is."""
    return _type_is(v, RECORD, False)


def is_string(v: Column) -> Column:
    return _type_is(v, STRING_TYPE, False)


def is_number(v: Column) -> Column:
    return _type_is(v, NUMBER, False)


def is_boolean(v: Column) -> Column:
    return _type_is(v, BOOLEAN, False)


def absent(v: Column) -> Column:
    return v.isNull()


def optional_record(v: Column) -> Column:
    return _type_is(v, RECORD, True)


def optional_string(v: Column) -> Column:
    return _type_is(v, STRING_TYPE, True)


def optional_number(v: Column) -> Column:
    return _type_is(v, NUMBER, True)


def record_text(text: Column) -> Column:
    """True when JSON text starts with '{' or '[', without parsing it again."""
    return F.regexp_extract(text, "^[\\s]*(.)", 1).isin("{", "[")


def all_of(arr: Column, check) -> Column:
    """True when ``arr`` is an array and every element passes ``check``."""
    return F.coalesce(arr.isNotNull() & F.forall(arr, check), F.lit(False))


def string_at(v: Column, path: str) -> Column:
    """String value at a path; null when absent or not a string."""
    f = field(v, path)
    return F.when(is_string(f), F.try_variant_get(f, "$", "string"))


def text_of(v: Column) -> Column:
    """Compact JSON text of a variant value."""
    return F.to_json(v)
