"""Compression and charset helpers. Column expressions return null for corrupt input instead of raising.

Spark has no built-in for gzip or strict GBK, so these run as Arrow UDFs. Pass null for rows that don't need
conversion to keep their bytes in the JVM.
"""

import hashlib
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from backhaul.functions.pieces import BLOCK_BYTES, iter_bounded_batches
from backhaul.functions.text import ascii_lower

# A Spark value must be under 2 GiB, with headroom for the rest of the row.
MAX_VALUE_BYTES = 2**30

_WINDOW_BITS = {"gzip": zlib.MAX_WBITS | 16, "deflate": zlib.MAX_WBITS}


def _convert_bytes(content: Column, convert: Callable[[bytes], bytes]) -> Column:
    def try_convert(value: bytes | None) -> bytes | None:
        try:
            return None if value is None else convert(value)
        except UnicodeError:
            return None

    @F.arrow_udf("binary")
    def convert_udf(values: pa.Array) -> pa.Array:
        return pa.array(map(try_convert, values.to_pylist()), values.type)

    return convert_udf(content)


def iter_gzip_blocks(source: BinaryIO) -> Iterator[bytes]:
    """Yield gzip-compressed blocks of a file. The timestamp is omitted, so the output is deterministic."""
    compressor = zlib.compressobj(6, wbits=_WINDOW_BITS["gzip"])
    while block := source.read(BLOCK_BYTES):
        yield compressor.compress(block)
    yield compressor.flush()


def iter_decompressed_blocks(
    source: BinaryIO, encoding: str = "gzip"
) -> Iterator[bytes]:
    """Decompress a file of any size, yielding at most `BLOCK_BYTES` at a time.

    Raises `zlib.error` unless the file is one or more complete 'gzip' members or a single 'deflate' stream,
    with no trailing bytes.
    """
    decompressor = zlib.decompressobj(_WINDOW_BITS[encoding])
    compressed = b""
    while compressed := compressed or source.read(2**16):
        if decompressor.eof and encoding != "gzip":
            raise zlib.error("Other bytes follow the compressed data")
        if decompressor.eof:
            decompressor = zlib.decompressobj(_WINDOW_BITS[encoding])
        yield decompressor.decompress(compressed, BLOCK_BYTES)
        compressed = (
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
    if not decompressor.eof:
        raise zlib.error("The compressed data is cut short")


def compute_size_and_md5(blocks: Iterable[bytes]) -> tuple[int, str]:
    size = 0
    digest = hashlib.md5(usedforsecurity=False)
    for block in blocks:
        size += len(block)
        digest.update(block)
    return size, digest.hexdigest()


def _decompress(data: bytes | None, encoding: str | None) -> tuple[bytes | None, bool]:
    content = bytearray()
    try:
        for block in (
            () if data is None else iter_decompressed_blocks(io.BytesIO(data), encoding)
        ):
            if len(content) <= MAX_VALUE_BYTES:
                content += block
    except zlib.error:
        return None, False
    too_large = len(content) > MAX_VALUE_BYTES
    return None if data is None or too_large else bytes(content), too_large


def decompress(compressed: Column, encoding: Column) -> Column:
    """Decompress a column with `iter_decompressed_blocks` into a `(content, too_large)` struct.

    `too_large` is true when `content` is null only because it exceeds `MAX_VALUE_BYTES`.
    """
    result_type = pa.struct({"content": pa.binary(), "too_large": pa.bool_()})

    @F.arrow_udf("content binary, too_large boolean")
    def decompress_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for values, encodings in batches:
            for rows in iter_bounded_batches(
                map(_decompress, values.to_pylist(), encodings.to_pylist())
            ):
                yield pa.array(rows, result_type)

    return decompress_udf(F.when(encoding.isin(*_WINDOW_BITS), compressed), encoding)


def normalize_charset(declared: Column) -> Column:
    """Normalize a case-insensitive charset name to 'utf-8' (the default) or 'gbk', or null if unsupported."""
    name = ascii_lower(F.coalesce(declared, F.lit("utf-8")))
    return F.when(name.isin("utf-8", "utf8"), "utf-8").when(name == "gbk", "gbk")


def decode_utf8(content: Column) -> Column:
    return F.try_validate_utf8(content.cast("string"))


def decode(content: Column, charset: Column) -> Column:
    """Decode bytes using a charset returned by `normalize_charset`."""
    from_gbk = _convert_bytes(
        F.when(charset == "gbk", content), lambda data: data.decode("gbk").encode()
    )
    return F.when(charset == "utf-8", decode_utf8(content)).otherwise(
        from_gbk.cast("string")
    )


def encode_gbk(text: Column) -> Column:
    """Encode text as GBK, returning null if any character cannot be encoded."""
    content = text.cast("binary")
    is_ascii = F.octet_length(text) == F.char_length(text)
    converted = _convert_bytes(
        F.when(~is_ascii, content), lambda data: data.decode().encode("gbk")
    )
    return F.when(is_ascii, content).otherwise(converted)


def decode_latin1(content: Column) -> Column:
    """Decode as Latin-1 (one character per byte) so string functions can search and slice binary data losslessly."""
    return F.decode(content.cast("binary"), "ISO-8859-1")


def encode_latin1(text: Column) -> Column:
    """Encode text as Latin-1, the inverse of `decode_latin1`."""
    return F.encode(text, "ISO-8859-1")
