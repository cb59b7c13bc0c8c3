"""Masking functions for sensitive columns. Nulls are preserved."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from backhaul.functions.digests import hmac_sha256
from backhaul.functions.urls import url_path


def mask_address(address: Column) -> Column:
    """Replace the last group of an IPv4 or IPv6 address with '*'."""
    return F.concat(F.regexp_extract(address, r"(?s)\A.*[.:]", 0), F.lit("*"))


def mask_name(name: Column) -> Column:
    """Replace every character after the first with '*'."""
    return F.concat(F.substring(name, 1, 1), F.repeat(F.lit("*"), F.length(name) - 1))


def build_masking_functions(key: str) -> dict[str, Callable[[Column], Column]]:
    """Map each masking policy action to its function. 'hash' is deterministic, so equal values remain linkable."""
    return {
        "keep": lambda value: value,
        "hash": lambda value: hmac_sha256(value.cast("string"), key),
        "mask_address": mask_address,
        "mask_name": mask_name,
        "strip_query": url_path,
    }
