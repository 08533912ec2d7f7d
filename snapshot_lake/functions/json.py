"""JSON expressions for landed page bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapshot_lake import spec

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A bare number after a key, with all that lies before it since the last match.
NUMBER_VALUE = (
    r'\G((?:[^"]++|"(?:[^"\\]++|\\.)*+"(?!\s*:\s*-?[0-9]))*+"(?:[^"\\]++|\\.)*+"\s*:\s*)(-?[0-9][0-9.eE+-]*+)'
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _end_mark(text: Column) -> Column:
    """A text that stands behind the parsed one: its digest, which it can't hold itself."""
    return F.md5(text.cast("binary"))


def _whole_array(body: Column, parsed: Column, element: str) -> Column:
    """The text `parsed` of a body as one JSON array, or NULL when it holds anything else or more.

    It is read as the first of two arrays, the second with the end mark, which
    only comes second when the first is complete and nothing follows it.
    """
    mark = F.concat(F.lit(',[{"id":"'), _end_mark(body), F.lit('"}]]'))
    pair = F.from_json(F.concat(F.lit("["), parsed, mark), f"array<array<{element}>>", STRICT)
    end = F.get(F.get(pair, 1), 0)["id"].cast("string")
    return F.when(body.rlike(r"^\s*\[") & (F.size(pair) == 2) & (end == _end_mark(body)), F.get(pair, 0))


def page_elements(body: Column | str) -> Column:
    """The page's array of Bronze records with all-text fields, or NULL.

    A field holding a number keeps its JSON literal as text; JSON null and an
    absent field are NULL; unknown fields are dropped.  A body that is not a
    JSON array (truncated, an object, junk, an array with text after it) gives NULL.
    """
    body = _col(body)
    return _whole_array(body, F.regexp_replace(body, NUMBER_VALUE, '$1"$2"'), spec.BRONZE_SCHEMA.simpleString())


def page_element_values(body: Column | str) -> Column:
    """The page's elements as maps from field name to JSON value (VARIANT), or NULL."""
    return _whole_array(_col(body), _col(body), "map<string,variant>")


def json_value(text: Column | str) -> Column:
    """The text parsed as exactly one JSON value (VARIANT), or NULL.

    It is read as an array's first element with the end mark after it, which
    only comes second when the value is complete and nothing follows it.
    """
    text = _col(text)
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), _end_mark(text), F.lit('"]')), "array<variant>", STRICT)
    closed = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, 1), "$", "string") == _end_mark(text))
    return F.when(closed, F.get(pair, 0))


def is_text(value: Column, path: str) -> Column:
    """True when a VARIANT value holds a JSON text at the path."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(value, path, "variant")) == "STRING", F.lit(False))


def json_kind(value: Column | str) -> Column:
    """'string', 'number', 'boolean', 'null' or 'nested' for a VARIANT value."""
    v = _col(value)
    t = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), "nested")
        .otherwise("number")
    )
