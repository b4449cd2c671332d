"""Decoding JSON message text into typed columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def text_struct(fields: Iterable[str]) -> str:
    """DDL of a struct that reads every named field as text, plus the corrupt-record slot."""
    cols = ", ".join(f"`{f}` string" for f in fields)
    return f"{cols}, `{CORRUPT}` string"


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse JSON text into a struct of text fields.

    Malformed text, JSON arrays and scalars land in the corrupt-record slot, so
    ``is_object`` can tell them apart from objects that merely lack fields.
    """
    return F.from_json(
        text,
        text_struct(fields),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT},
    )


def parsed_once(text: Column, fields: Iterable[str]) -> Column:
    """``parse_object`` as a one-row generator, for use in ``select``.

    Filters on parsed fields are otherwise pushed below the projection and the
    parse is repeated once per referenced field; a generator keeps the parse
    in its own plan node, so each message is parsed once.
    """
    return F.explode(F.array(parse_object(text, fields)))


def nothing_follows(text: Column) -> Column:
    """Whether a text that starts with a JSON object holds nothing else.

    The parser stops after the first value. Only a single value fits both into an array and into
    an object's field. That check is skipped where the first closing brace ends the text.
    """
    both = F.concat(F.lit("["), text, F.lit(',{"x":'), text, F.lit("},0]"))
    alone = F.coalesce(F.json_array_length(both) == 3, F.lit(False))
    return (F.instr(text, "}") == F.length(text)) | alone


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text parsed as a JSON object with nothing after it."""
    return text.isNotNull() & parsed.isNotNull() & parsed[CORRUPT].isNull() & nothing_follows(text)


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def integer_text(c: Column) -> Column:
    """The text as bigint when it is an optional sign followed by digits, else null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def decimal_text(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Trimmed text as a decimal rounded half up, or null when it is not a decimal number.

    A decimal number is an optional sign, digits and an optional fraction.
    """
    t = F.trim(c)
    return F.when(
        t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"),
        F.round(t.try_cast("decimal(38,10)"), scale).try_cast(f"decimal({precision},{scale})"),
    )


def int_text(c: Column) -> Column:
    """Trimmed text as int when it is an integer, else null."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
