"""File path helpers and media type lookup. Paths are case-sensitive and use '/' as the only separator."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Media types by file extension.
MEDIA_TYPES = {
    ".css": "text/css",
    ".js": "application/javascript",
    ".png": "image/png",
    ".txt": "text/plain",
}


def resolve_parent_segments(segments: Column) -> Column:
    """Resolve each '..' in an array of path segments by removing the preceding segment, if any."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        without_last = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", without_last).otherwise(
            F.array_append(acc, segment)
        )

    return F.aggregate(segments, F.array().cast("array<string>"), apply_segment)


def normalize(path: Column) -> Column:
    """Return the absolute path without empty, '.' and '..' segments: 'a//b/../c/' becomes '/a/c'."""
    segments = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    normalized = F.concat(
        F.lit("/"), F.array_join(resolve_parent_segments(segments), "/")
    )
    is_normalized = (
        path.startswith("/")
        & ~path.endswith("/")
        & ~path.contains("//")
        & ~path.contains("/.")
    )
    return F.when(is_normalized, path).otherwise(normalized)


def join(*parts: Column) -> Column:
    return normalize(F.concat_ws("/", *parts))


def resolve(base: Column, path: Column) -> Column:
    """Normalize `path`, resolving it against the directory `base` if it is relative."""
    return join(F.when(~path.startswith("/"), base), path)


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def to_safe_filename(text: Column) -> Column:
    """Return the text unchanged if it is a short, safe file name, otherwise its hash plus a sanitized suffix."""
    safe_suffix = F.right(F.regexp_replace(text, r"[^\w.-]", ""), F.lit(60))
    return F.when(text.rlike(r"\A\w[\w.-]{0,99}\z"), text).otherwise(
        F.concat(F.md5(text), F.lit("~"), safe_suffix)
    )


def parent(path: Column) -> Column:
    """Return the parent directory of a normalized path, with the root as an empty string."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def self_and_ancestors(directory: Column) -> Column:
    """Return a directory (as produced by `parent`) and all its ancestors, with the root as '/'."""
    depths = F.sequence(F.lit(1), F.size(F.split(directory, "/")))
    return F.transform(
        depths,
        lambda depth: F.when(depth == 1, "/").otherwise(
            F.call_function("substring_index", directory, F.lit("/"), depth)
        ),
    )


def extension(path: Column) -> Column:
    """Return the file extension including its '.', or an empty string if there is none. A leading '.' is ignored."""
    return F.regexp_extract(file_name(path), r"(?s).(\.[^.]*+)\z", 1)


def has_suffix(path: Column, *suffixes: str) -> Column:
    """Check whether the path ends with any of `suffixes`, ignoring ASCII case."""
    return path.rlike(
        "(?i)(?:" + "|".join(rf"\Q{suffix}\E" for suffix in suffixes) + r")\z"
    )


def media_type(path: Column, types: Mapping[str, str], default: str) -> Column:
    return F.coalesce(
        *(F.when(path.endswith(suffix), name) for suffix, name in types.items()),
        F.lit(default),
    )
