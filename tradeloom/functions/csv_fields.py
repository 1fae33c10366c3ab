"""Parse and format RFC 4180 records with a variable field count, which ``from_csv`` and ``to_csv`` do not support."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_COMMA_AND_FIELD = rf",({_QUOTED}(?=,|\z)|[^,]*+)"


def split_csv(line: Column) -> Column:
    """Split a CSV line into unquoted fields without trimming. Fields with malformed quoting are kept as is."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def minimal_quoting(line: Column) -> Column:
    """Normalize a CSV line so that only fields containing a comma or a quote are quoted."""
    return when(
        line.contains('"'), array_join(transform(split_csv(line), _quote), ",")
    ).otherwise(line)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)


def _quote(field: Column) -> Column:
    quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.contains(",") | field.contains('"'), quoted).otherwise(field)
