"""Reading JSON records held as text or bytes.

A *record* is a value that holds one JSON object at its start.  Text after
the closing brace is ignored and, when a key repeats, the last value wins;
both follow Spark's JSON reader.  Fields are read with ``from_json`` and an
explicit schema: Catalyst prunes the schema to the fields a query uses, and a
field whose JSON type does not match its schema type is NULL while the other
fields are kept.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utf8_text(value: Column) -> Column:
    """Bytes as text, without validation (for parsing)."""
    return value.cast("string")


def repaired_text(value: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


#: Parser options for standard JSON: no single quotes and no NaN or
#: Infinity literals (unescaped control characters and unquoted names are
#: already rejected by default).
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: The field that receives the text of a message the parser rejects.
CORRUPT = "_corrupt_record"
_CORRUPT = CORRUPT


def checked_record(text: Column, fields: Mapping[str, T.DataType] | None = None) -> Column:
    """Parse text once into the named fields as text plus the parser's verdict.

    The struct is never NULL: it holds each field as JSON text (strings
    unquoted) and ``_corrupt_record``, which is NULL exactly when the text
    starts with a complete JSON object (see :func:`record_ok`).  Every field
    is text, so no type mismatch can mark a valid object as rejected.
    """
    names = list(fields or {})
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names]
                          + [T.StructField(_CORRUPT, T.StringType(), True)])
    parsed = F.from_json(text, schema, dict(STRICT_JSON, columnNameOfCorruptRecord=_CORRUPT))
    rejected = F.struct(*[F.lit(None).cast("string").alias(n) for n in names],
                        F.lit("").alias(_CORRUPT))
    return F.coalesce(parsed, rejected)


def record_ok(checked: Column) -> Column:
    """Whether a :func:`checked_record` struct (or its columns) holds an object."""
    return checked.getField(_CORRUPT).isNull()


def is_json_object(text: Column) -> Column:
    """True when the text starts with a complete JSON object.

    Arrays, scalars, ``null``, empty or truncated text, unescaped quotes or
    control characters and single-quoted names all give false, as does NULL;
    text after the object is ignored.
    """
    return record_ok(checked_record(text))


def json_record(text: Column, fields: Mapping[str, T.DataType]) -> Column:
    """A struct of the named top-level fields of a JSON record.

    ``StringType`` fields keep a non-string JSON value as its JSON text;
    numeric fields are NULL unless the JSON value is a number of that kind.
    Text that is not a standard JSON object gives all-NULL fields.
    """
    schema = T.StructType([T.StructField(name, dtype, True)
                           for name, dtype in fields.items()])
    parsed = F.from_json(text, schema, STRICT_JSON)
    numbers = [name for name, dtype in fields.items() if not isinstance(dtype, T.StringType)]
    if not numbers:
        return parsed
    # The parser passes over a repeated key's value of the wrong type.  Only
    # messages that show a numeric key twice take the second, exact reading.
    repeated = reduce(or_, [_shows_twice(text, json.dumps(n)) for n in numbers])
    texts = F.from_json(text, T.StructType([T.StructField(n, T.StringType(), True) for n in fields]), STRICT_JSON)
    exact = F.struct(*[(_last_number(text, n, texts.getField(n), dtype) if n in numbers else texts.getField(n))
                       .alias(n) for n, dtype in fields.items()])
    return F.when(repeated, exact).otherwise(parsed)


def _shows_twice(text: Column, key: str) -> Column:
    """Whether a text holds ``key`` more than once; most texts lack it, which is quickly seen."""
    return text.contains(key) & (F.octet_length(F.substring_index(text, key, 2)) < F.octet_length(text))


def _last_number(text: Column, key: str, value: Column, dtype: T.DataType) -> Column:
    """The last value of a key as a number, NULL when that value is of another kind."""
    pattern = r"^-?[0-9]+$" if isinstance(dtype, T.IntegralType) else r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
    return F.when(value.rlike(pattern) & ~is_quoted(text, key), value).try_cast(dtype)


def is_quoted(text: Column, key: str) -> Column:
    """Whether the last value shown for a key in JSON text is a string."""
    shown = re.escape(json.dumps(key)) + r"\s*:\s*"
    return text.rlike(shown + '"') & (F.regexp_extract(text, "(?s).*" + shown + "(.)", 1) == '"')


def may_hold_text(text: Column, *needles: str) -> Column:
    """Cheap pre-filter: could a JSON string value equal one of ``needles``?

    A JSON string equal to a needle either shows the needle literally or
    spells some characters with a ``\\u`` escape, so rows failing this test
    can be skipped before the (much more expensive) JSON parse without
    changing any result.
    """
    cond = text.contains("\\u")
    for needle in needles:
        cond = cond | text.contains(needle)
    return F.coalesce(cond, F.lit(False))
