"""Format and parse access log lines in the Combined Log Format."""

import zlib
from collections.abc import Iterable, Iterator
from string import Formatter
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions.codecs import iter_decompressed_blocks
from backhaul.functions.labels import first_matching_label
from backhaul.functions.pieces import BLOCK_BYTES, read_atomically
from backhaul.functions.reuse import with_computed
from backhaul.functions.times import format_time_of_day

COMBINED_FORMAT = (
    '{remote_addr} - {remote_user} [{date}:{time} +0000] "{http_method} {url} HTTP/{http_version}" '
    '{status} {bytes_sent} "{referer}" "{user_agent}"'
)
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
LOG_SUFFIXES = (".log", ".log.gz")
LOG_BLOCK_SCHEMA = "first_line int, text string"

_TOKEN_PATTERN = "([^ ]++)"
_QUOTED_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_DATE_PATTERN = rf"(\d\d)/({'|'.join(MONTHS)})/(?!0000)(\d{{4}})"
_TIME_PATTERN = r"([01]\d|2[0-3]):([0-5]\d):([0-5]\d) ([+-](?:[01]\d|2[0-3])[0-5]\d)"
_LINE_PATTERN = (
    rf'(?s)\A{_TOKEN_PATTERN} - {_TOKEN_PATTERN} \[{_DATE_PATTERN}:{_TIME_PATTERN}\] "{_TOKEN_PATTERN} {_TOKEN_PATTERN} HTTP/[^ ]+" '
    rf"(\d{{3}}|-) (\d{{1,18}}|-) {_QUOTED_PATTERN} {_QUOTED_PATTERN}\z"
)
_CAPTURE_GROUPS = """
    remote_addr remote_user day month year hour minute second zone http_method url status bytes_sent referer user_agent
""".split()


def _format_log_field(value: Column) -> Column:
    """Format a value as a log field, escaping backslashes and quotes. Null or empty values become '-'."""
    escaped = text = value.cast("string")
    for char in ("\\", '"'):
        escaped = F.replace(escaped, F.lit(char), F.lit("\\" + char))
    return F.when(text != "", escaped).otherwise("-")


def format_log_lines(requests: DataFrame) -> DataFrame:
    """Format each request as one `line`, with its `log_day` as 'YYYYMMDD'. Control characters become spaces."""
    day = F.col("ts").cast("date")
    timestamp_fields = {
        "date": F.date_format(day, "dd/MMM/yyyy"),
        "time": format_time_of_day(F.col("ts")),
    }
    parts = []
    for literal, field, _, _ in Formatter().parse(COMBINED_FORMAT):
        parts.append(F.lit(literal))
        if field:
            parts.append(
                timestamp_fields[field]
                if field in timestamp_fields
                else _format_log_field(F.col(field))
            )
    line = F.regexp_replace(F.concat(*parts), r"[\x00-\x1f]", " ")
    return requests.select(
        F.replace(day.cast("string"), F.lit("-")).alias("log_day"), line.alias("line")
    )


def _read_line_blocks(file: BinaryIO, compressed: bool) -> Iterator[tuple[int, str]]:
    file.seek(0)
    first_line, buffer = 1, bytearray()
    for block in (
        iter_decompressed_blocks(file)
        if compressed
        else iter(lambda: file.read(BLOCK_BYTES), b"")
    ):
        complete_lines, newline, remainder = block.rpartition(b"\n")
        if newline:
            yield first_line, (buffer + complete_lines + newline).decode()
            first_line += block.count(newline)
            buffer.clear()
        buffer += remainder
    yield first_line, buffer.decode()


def log_blocks(file_id: int, path: str, file: BinaryIO) -> Iterable[tuple]:
    """Read a plain or gzipped log of any size as `LOG_BLOCK_SCHEMA` rows of complete lines.

    A file that cannot be decoded produces a single row of nulls.
    """
    if not path.endswith(LOG_SUFFIXES):
        return []
    try:
        return read_atomically(
            lambda: _read_line_blocks(file, path.endswith(".gz")), held=16
        )
    except (zlib.error, UnicodeError):
        return [(None, None)]


def split_blocks_into_lines(blocks: DataFrame) -> DataFrame:
    """Explode `log_blocks` output into numbered, non-empty lines. An undecodable file produces one null line."""
    lines = F.split(F.replace("text", F.lit("\r\n"), F.lit("\n")), "\n")
    exploded = blocks.select(
        "file_id", "first_line", F.posexplode_outer(lines).alias("index", "line")
    )
    return exploded.where("line IS DISTINCT FROM ''").selectExpr(
        "file_id", "first_line + index AS line_no", "line"
    )


def parse_lines(lines: DataFrame, null_reason: str) -> DataFrame:
    """Parse each `line` into typed request columns. Invalid rows keep the raw `line` and get a failure `reason`."""
    # Match the regex only once per line: join its groups with newlines, which no line contains, then split them.
    joined_groups = F.regexp_replace(
        "line",
        _LINE_PATTERN,
        "\n".join(f"${number}" for number in range(1, len(_CAPTURE_GROUPS) + 1)),
    )
    parsed = with_computed(lines, "groups", F.split(joined_groups, "\n"))
    fields = {
        name: F.get("groups", index) for index, name in enumerate(_CAPTURE_GROUPS)
    }

    year, day, hour, minute, second, zone = (
        fields[name].cast("int")
        for name in ("year", "day", "hour", "minute", "second", "zone")
    )
    month = F.array_position(F.lit(list(MONTHS)), fields["month"]).cast("int")
    utc_offset = F.make_dt_interval(hours=(zone / 100).cast("int"), mins=zone % 100)
    parsed = parsed.withColumn(
        "ts",
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second) - utc_offset,
    )
    is_valid = F.col("ts").isNotNull()

    def get_field_or_null(name: str) -> Column:
        return F.when(is_valid & (fields[name] != "-"), fields[name])

    return parsed.select(
        *lines.drop("line").columns,
        is_valid.alias("valid"),
        "ts",
        *(
            get_field_or_null(name).alias(name)
            for name in ("remote_addr", "remote_user", "http_method", "url")
        ),
        get_field_or_null("status").cast("int").alias("status"),
        get_field_or_null("bytes_sent").cast("long").alias("bytes_sent"),
        *(
            F.regexp_replace(get_field_or_null(name), r"(?s)\\(.)", "$1").alias(name)
            for name in ("referer", "user_agent")
        ),
        first_matching_label(
            {null_reason: F.col("line").isNull(), "invalid_line": ~is_valid}
        ).alias("reason"),
        F.when(~is_valid, F.col("line")).alias("line"),
    )
