"""Scan functions for `files.scan_files` that compress and decompress gzip files of any size."""

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from backhaul.functions.codecs import (
    iter_gzip_blocks,
    compute_size_and_md5,
    iter_decompressed_blocks,
)
from backhaul.functions.pieces import BLOCK_BYTES
from backhaul.sources.files import Folder

COMPRESSED_SCHEMA = "gz_path string, restored_bytes long, restored_md5 string, compressed_bytes long, archive string"
DECOMPRESSED_SCHEMA = "plain_path string, reason string, size_bytes long, content_md5 string, part_no long, content binary"

_MAX_NAME_LENGTH = 50


def pack(location: str, file_id: int, path: str, file: BinaryIO) -> Iterator[tuple]:
    """Write a gzip archive under `location`, read it back and yield its metadata as a `COMPRESSED_SCHEMA` row."""
    safe_name = re.sub(r"[^\w.-]", "_", path.rpartition("/")[2])[-_MAX_NAME_LENGTH:]
    target = Folder(location)
    archive_path = f"{zlib.crc32(b'%d' % file_id) & 0xFFF:03x}/{file_id}-{safe_name}.gz"
    with target.create(f"/{archive_path}") as archive:
        compressed_size = sum(map(archive.write, iter_gzip_blocks(file)))
    with target.open(f"/{archive_path}") as archive:
        yield f"{path}.gz", *compute_size_and_md5(
            iter_decompressed_blocks(archive)
        ), compressed_size, archive_path


def _rechunk_blocks(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield chunks of `BLOCK_BYTES` followed by the remainder, which is empty only for empty input."""
    buffer = bytearray()
    for block in blocks:
        buffer += block
        if len(buffer) > BLOCK_BYTES:
            yield bytes(buffer[:BLOCK_BYTES])
            del buffer[:BLOCK_BYTES]
    yield bytes(buffer)


def unpack(file_id: int, path: str, file: BinaryIO) -> Iterator[tuple]:
    """Decompress an archive into numbered chunks, yielded as `DECOMPRESSED_SCHEMA` rows.

    The entire archive is validated before the first chunk is yielded. A corrupt archive yields its raw bytes instead.
    """
    try:
        metadata, blocks = (
            None,
            *compute_size_and_md5(iter_decompressed_blocks(file)),
        ), iter_decompressed_blocks(file)
    except zlib.error:
        metadata, blocks = ("damaged", None, None), iter(
            lambda: file.read(BLOCK_BYTES), b""
        )
    file.seek(0)
    for part_no, chunk in enumerate(_rechunk_blocks(blocks), 1):
        yield path[:-3], *metadata, part_no, chunk
