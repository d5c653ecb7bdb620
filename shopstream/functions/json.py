"""JSON handling of app log bodies.

A body is accepted when it is a JSON object.  ``from_json`` with a corrupt
record column parses it once on the JVM: objects fill the fields, anything
else (arrays, scalars, broken text) lands in the corrupt column.  Fields are
read as text, so a JSON number arrives as its JSON text and ``12`` and
``"12"`` read the same.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.schemas import EVENT_FIELDS, STARTUP_FIELDS

#: Every text field a startup or event log may carry.
LOG_FIELDS = list(dict.fromkeys(STARTUP_FIELDS + EVENT_FIELDS))
CORRUPT = "_corrupt_record"
LOG_BODY = T.StructType(
    [T.StructField(name, T.StringType()) for name in LOG_FIELDS]
    + [T.StructField(CORRUPT, T.StringType())]
)

# JSON's insignificant white space: space, tab, line feed, carriage return.
_JSON_SPACE = " \t\n\r"


#: A JSON string literal, written with possessive quantifiers so long texts
#: never make the regular expression engine backtrack.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def numbers_as_text(body: Column, names: list[str]) -> Column:
    """The body with the numbers of the named fields in quotes, so that ``1.50`` is not read as ``1.5``.

    Whole numbers are read as written anyway; bodies without other ones stay as they are.
    """
    key = rf'"(?:{"|".join(map(re.escape, names))})"\s*+:\s*+(?=-?[0-9])'
    before = rf'\G((?:[^"]++|(?!{key}){_STRING_LITERAL})*+{key})'
    quoted = F.regexp_replace(body, F.lit(rf"{before}({_NUMBER})(?=\s*+[,}}])"), F.lit('$1"$2"'))
    return F.when(body.rlike(r":\s*+-?(?:[0-9]++[.eE]|(?<=-)0)"), quoted).otherwise(body)


def parse_body(body: Column, schema: T.StructType = LOG_BODY) -> Column:
    """Parse a body into a struct of text fields plus the corrupt-record column."""
    return F.from_json(numbers_as_text(body, [n for n in schema.names if n != CORRUPT]), schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE",
                                         "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


#: A body with no braces or brackets but those around it, not even in its strings.
_PLAIN_OBJECT = r"^[ \t\n\r]*+\{[^{}\[\]]*+\}[ \t\n\r]*+$"
#: A structure-only text of an object without nested objects or arrays.
_FLAT_OBJECT = r"^\{[^{}\[\]]*\}$"
#: A lone JSON scalar once string literals are emptied.
_SCALAR = r"^(\"\"|-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|null)$"


def _structure(body: Column) -> Column:
    """The body with string literals emptied and white space removed."""
    no_strings = F.regexp_replace(body, F.lit(_STRING_LITERAL), F.lit('""'))
    return F.regexp_replace(no_strings, F.lit("[ \t\n\r]"), F.lit(""))


def _closes_once(structure: Column) -> Column:
    """True when bracket depth first returns to zero at the very last character."""
    init = F.struct(F.lit(0).alias("d"), F.lit(False).alias("closed"), F.lit(False).alias("bad"))

    def step(acc, c):
        delta = (F.when(c.isin("{", "["), 1).when(c.isin("}", "]"), -1).otherwise(0))
        depth = acc["d"] + delta
        return F.struct(depth.alias("d"), (acc["closed"] | (depth == 0)).alias("closed"),
                        (acc["bad"] | (acc["closed"] & (c != F.lit("")))).alias("bad"))

    end = F.aggregate(F.split(structure, ""), init, step)
    return end["closed"] & ~end["bad"]


def single_value(body: Column) -> Column:
    """True when nothing but white space follows the body's first JSON value.

    The JSON reader stops after the first complete value, so text trailing a
    valid object (``{...}}`` or ``{...} x``) would otherwise pass unnoticed.
    Objects without nesting are settled by a regular expression, most of them
    on the body as it is; the others by a bracket-depth scan over the string-free
    structure.
    """
    structure = _structure(body)
    return (F.when(body.rlike(_PLAIN_OBJECT), F.lit(True))
            .when(structure.rlike(_FLAT_OBJECT), F.lit(True))
            .when(structure.rlike(_SCALAR), F.lit(True))
            .otherwise(_closes_once(structure)))


def accepted(parsed: Column, single: Column) -> Column:
    """Whether a body is exactly one JSON object.

    ``parsed`` is ``parse_body(body)`` and ``single`` is ``single_value(body)``.
    """
    return F.coalesce(parsed.isNotNull() & parsed[CORRUPT].isNull() & single, F.lit(False))


def is_object(body: Column, parsed: Column) -> Column:
    """Whether ``body`` is exactly one JSON object, given ``parsed = parse_body(body)``."""
    return accepted(parsed, single_value(body))


def reject_reason(body: Column, is_accepted: Column) -> Column:
    """Why a body is not accepted: ``null_body``, ``not_object`` or ``bad_json``.

    NULL for accepted bodies.  Only rejected rows pay for the second parse that
    tells valid non-object JSON from broken text.
    """
    trimmed = F.trim(body, F.lit(_JSON_SPACE))
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when(is_accepted, F.lit(None).cast("string"))
        .when(F.try_parse_json(body).isNotNull() & ~trimmed.startswith("{") & single_value(body),
              F.lit("not_object"))
        .otherwise(F.lit("bad_json"))
    )


def stamp(body: Column, clock: Column) -> Column:
    """The body's object with key ``ts`` set to ``clock`` as a JSON number.

    For an accepted body (exactly one JSON object).  A body whose text has
    no ``"ts"`` at all cannot hold a ``ts`` key, so the key is appended
    before the closing brace and every other byte stays as sent.  Other
    bodies go through ``map<string, variant>``, which drops the client's
    ``ts`` and keeps every other value's JSON type.  A body that repeats a key
    has no such map; there the key is appended too, since the last value counts.  Line breaks between
    values become spaces, so that the result is one line.
    """
    trimmed = F.trim(body, F.lit(_JSON_SPACE))
    inner = F.rtrim(F.substring(trimmed, F.lit(1), F.length(trimmed) - 1), F.lit(_JSON_SPACE))
    sep = F.when(inner == F.lit("{"), F.lit("")).otherwise(F.lit(","))
    appended = F.concat(inner, sep, F.lit('"ts":'), clock.cast("long").cast("string"), F.lit("}"))
    appended = F.translate(appended, "\r\n", "  ")
    as_map = F.try_parse_json(body).try_cast("map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: k != F.lit("ts"))
    rebuilt = F.to_json(F.map_concat(kept, F.create_map(F.lit("ts"), clock.cast("long").cast("variant"))))
    return F.when(F.instr(body, '"ts"') == 0, appended).otherwise(F.coalesce(rebuilt, appended))
