"""CSV records as Spark expressions.

A field is either unquoted text with no double quote or comma, or
double-quoted text in which a quote is written twice. Fields are separated
by commas. A record that breaks this rule is broken.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the Java regex engine from recursing per
# character on long quoted fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
RECORD_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Matched against the record with a comma put in front, so every match
# starts with a comma and none is empty (an empty match would make the
# regex engine skip the next character).
_FIELD_PATTERN = rf",({_FIELD})"

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def record_is_well_formed(record: Column) -> Column:
    return record.rlike(RECORD_PATTERN)


def split_record(record: Column) -> Column:
    """The record's fields as an array of strings; empty fields are null.

    Only meaningful for well-formed records."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        value = F.when(f.startswith('"'), inner).otherwise(f)
        return F.when(value != "", value)

    return F.transform(raw, unquote)


def plain_integer(text: Column) -> Column:
    """The bigint of plain integer text, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def plain_decimal(text: Column, type_: str = "decimal(10,2)") -> Column:
    """The decimal of plain integer or decimal text, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(type_))
