"""Strict parsing of individual CSV lines and JSON bodies, for cases where Spark's parsers are too permissive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4180 quoted field: bounded by commas or line boundaries, with embedded quotes doubled. The quantifiers are
# possessive so that fields of any length match in one pass.
QUOTED_FIELD = r'"(?<![^,]")[^"]*+"(?:"[^"]*+")*+(?![^,])'

# Quotes are escaped by doubling. Without the second option, the parser drops NUL characters adjacent to quotes.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# `from_csv` treats this character as the end of the record, so it is replaced with a placeholder during parsing.
CSV_END_MARKER = "\uffff"
END_MARKER_PLACEHOLDER = "\ufffeU+FFFF\ufffe"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_utf8(column: str) -> Column:
    return F.is_valid_utf8(F.col(column).cast("string"))


def decoded(column: str, is_latin_1: Column) -> Column:
    """Decode a binary column as Latin-1 where `is_latin_1` is true, and as UTF-8 otherwise."""
    return F.when(is_latin_1, F.decode(column, "ISO-8859-1")).otherwise(
        F.col(column).cast("string")
    )


def strip_quoted_fields(line: Column) -> Column:
    """Blank out valid quoted fields, so remaining commas are delimiters and remaining quotes are malformed."""
    return F.regexp_replace(line, QUOTED_FIELD, "")


def field_count(stripped_line: Column) -> Column:
    """Count the fields in a `strip_quoted_fields` result; return null if the quoting is malformed."""
    n_commas = F.octet_length(stripped_line) - F.octet_length(
        F.replace(stripped_line, F.lit(","))
    )
    return F.when(~stripped_line.contains('"'), n_commas + 1)


def parse_csv_record(line: Column, n_fields: int) -> Column:
    """Parse a correctly quoted line into a struct of `n_fields` fields. Read each field with `csv_text`."""
    schema = ", ".join(f"field_{index} string" for index in range(n_fields))
    return F.from_csv(
        F.replace(line, F.lit(CSV_END_MARKER), F.lit(END_MARKER_PLACEHOLDER)),
        schema,
        CSV_QUOTING,
    )


def csv_text(field: Column) -> Column:
    """Return the original text of a `parse_csv_record` field, or null if it is empty or missing."""
    return F.replace(
        F.nullif(field, F.lit("")), F.lit(END_MARKER_PLACEHOLDER), F.lit(CSV_END_MARKER)
    )


def parse_json_object(body: Column, keys: Sequence[str]) -> Column:
    """Parse the top-level `keys` into a struct of strings; return null unless the body is exactly one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the body is wrapped in an array and
    followed by a sentinel object holding its checksum. The parser only reaches the sentinel if the body is valid.
    """
    checksum = F.xxhash64(body).cast("string")
    json_array = F.concat(
        F.lit("["), body, F.lit(f',{{"{keys[0]}":"'), checksum, F.lit('"}]')
    )
    item_schema = ", ".join(f"`{key}`: string" for key in keys)
    parsed = F.array(
        F.from_json(json_array, f"array<struct<{item_schema}>>", STRICT_JSON)
    )

    def extract_if_valid(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1)[keys[0]] == checksum),
            F.get(items, 0),
        )

    return F.transform(parsed, extract_if_valid)[0]
