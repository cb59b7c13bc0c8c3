"""String expressions with no direct Spark built-in equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, as protocols do for header, charset and file type names."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def compare_strings(left: Column, right: Column) -> Column:
    """Return -1, 0 or 1 if `left` is less than, equal to or greater than `right` in code point order."""
    return (left > right).cast("int") - (left < right).cast("int")


def to_base64(content: Column) -> Column:
    """Encode as padded base64 without line breaks. The built-in wraps lines at 76 characters."""
    return F.replace(F.base64(content.cast("binary")), F.lit("\r\n"), F.lit(""))


def first_code(text: Column) -> Column:
    """Return the first character's UTF-8 bytes as a big-endian integer, or 0 for an empty string."""
    return F.conv(F.concat(F.lit("0"), F.hex(F.substring(text, 1, 1))), 16, 10).cast(
        "long"
    )


def code_to_character(code: Column) -> Column:
    """Convert a code returned by `first_code` back to its character."""
    return F.unhex(F.hex(code)).cast("string")


def lines(text: Column) -> Column:
    """Split text on every CR and LF, dropping empty lines."""
    return F.array_remove(F.split(text, r"[\r\n]"), "")
