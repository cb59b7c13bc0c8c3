"""Salted and keyed hashes built on Spark's native hash functions."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# HMAC constants (RFC 2104): the block size of SHA-256, and the inner and outer padding bytes.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def salted_md5(value: Column, salt: Column) -> Column:
    """Return the hex MD5 of 'value:salt'. MD5 is weak; use this only to match existing hashes."""
    return F.md5(F.concat(value, F.lit(":"), salt))


def hmac_sha256(value: Column, key: str) -> Column:
    """Return the hex HMAC-SHA256 of the value's bytes.

    The padded key appears as a literal in the query plan. If others can read plans or event logs, redact it with
    `spark.sql.redaction.string.regex=0x[0-9A-F]{128}`.
    """
    key_block = key.encode()
    if len(key_block) > _BLOCK_BYTES:
        key_block = hashlib.sha256(key_block).digest()
    key_block = key_block.ljust(_BLOCK_BYTES, b"\0")

    def hash_with_pad(pad: int, message: Column) -> Column:
        return F.sha2(
            F.concat(F.lit(bytes(byte ^ pad for byte in key_block)), message), 256
        )

    return hash_with_pad(
        _OUTER_PAD, F.unhex(hash_with_pad(_INNER_PAD, value.cast("binary")))
    )
