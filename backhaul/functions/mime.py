"""Parse MIME headers and multipart bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from backhaul.functions.codecs import decode_latin1
from backhaul.functions.patterns import escape_regex
from backhaul.functions.reuse import let
from backhaul.functions.text import ascii_lower

_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_PARAMETER = rf"(?s);\s*+([^;=\s]++\s*+=\s*+(?:{_QUOTED}|[^;]*+))"
_WHITESPACE = " \t\r\n"


def media_type(content_type: Column) -> Column:
    """A Content-Type without its parameters, in lower case."""
    return ascii_lower(
        F.btrim(F.substring_index(content_type, ";", 1), F.lit(_WHITESPACE))
    )


def _unquote(value: Column) -> Column:
    unquoted = F.regexp_replace(
        F.substr(value, F.lit(2), F.length(value) - 2), r'\\(["\\])', "$1"
    )
    return F.when(value.rlike(rf"(?s)\A{_QUOTED}\z"), unquoted).otherwise(value)


def get_header_parameter(header: Column, name: str) -> Column:
    """Return the unquoted value of the first parameter matching `name` (case-insensitive), or null if missing."""
    matches = F.filter(
        F.regexp_extract_all(header, F.lit(_PARAMETER), 1),
        lambda parameter: parameter.rlike(rf"(?i)\A{name}\s*="),
    )
    return let(
        F.btrim(
            F.regexp_extract(F.get(matches, 0), "(?s)=(.*)", 1), F.lit(_WHITESPACE)
        ),
        _unquote,
    )


def sections(body: Column, boundary: Column) -> Column:
    """Split a multipart body into `(headers, content)` structs, decoded with `decode_latin1`.

    Returns null if the closing delimiter is missing.
    """
    delimiter = F.concat(F.lit("\r\n--"), decode_latin1(boundary))
    close_delimiter = F.concat(delimiter, F.lit("--"))

    def parse_section(text: Column) -> Column:
        headers = F.substring_index(text, "\r\n\r\n", 1)
        return F.struct(
            headers.alias("headers"),
            F.substr(text, F.length(headers) + 5).alias("content"),
        )

    def split_sections(text: Column) -> Column:
        parts = F.split(
            F.split_part(text, close_delimiter, F.lit(1)),
            F.concat(escape_regex(delimiter), F.lit(r"[ \t]*(?=\r\n)")),
        )
        return F.when(
            text.contains(close_delimiter),
            F.transform(F.slice(parts, 2, F.size(parts)), parse_section),
        )

    return let(F.concat(F.lit("\r\n"), decode_latin1(body)), split_sections)


def get_section_header(section: Column, name: str) -> Column:
    """Return a section's header value by case-insensitive name, or null if it is missing or empty."""
    value = F.regexp_extract(section["headers"], rf"(?i)\r\n{name}:([^\r\n]*)", 1)
    return F.nullif(F.btrim(value, F.lit(_WHITESPACE)), F.lit(""))
