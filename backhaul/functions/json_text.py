"""Parse JSON of any depth and length, for the rare documents that exceed Spark's parser limits."""

import json
import re
from collections.abc import Iterator, Mapping

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_WHITESPACE = r"[ \t\n\r]*"
_VALUE = re.compile(rf"{_WHITESPACE}([\[{{]|{_STRING}|{_NUMBER}|true|false|null)")
_FIELD_NAME = re.compile(rf"{_WHITESPACE}({_STRING}){_WHITESPACE}:")
_DELIMITER = re.compile(rf"{_WHITESPACE}([,\]}}]|\Z)")


def _expect(pattern: re.Pattern, text: str, offset: int) -> re.Match:
    if not (match := pattern.match(text, offset)):
        raise ValueError(f"Invalid JSON at offset {offset}")
    return match


def walk(text: str) -> Iterator[tuple[list[str | None], int, int]]:
    """Yield `(path, start, end)` for each value in post-order. Raises ValueError if `text` is not valid JSON.

    A path has one entry per level: a field name, or None for an array element. The list is mutated in place, so it
    is only valid until the next iteration.
    """
    path, starts, offset = [], [], 0
    while True:
        if starts and text[starts[-1]] == "{":
            name_match = _expect(_FIELD_NAME, text, offset)
            path[-1], offset = json.loads(name_match[1]), name_match.end()
        start, offset = _expect(_VALUE, text, offset).span(1)
        if text[start] not in "[{":
            yield path, start, offset
        else:
            starts.append(start)
            path.append(None)
            if not (delimiter := _DELIMITER.match(text, offset)) or delimiter[
                1
            ] not in ("]", "}"):
                continue
        while (delimiter := _expect(_DELIMITER, text, offset))[1] != "," or not starts:
            if not starts and not delimiter[1]:
                return
            if not starts or text[starts[-1]] + delimiter[1] not in ("[]", "{}"):
                raise ValueError(f"Invalid JSON at offset {offset}")
            path.pop()
            offset = delimiter.end()
            yield path, starts.pop(), offset
        offset = delimiter.end()


def truncate_to_depth(text: str, depth: int) -> str:
    """Return the JSON with objects and arrays at `depth` emptied and overly long numbers rewritten as doubles."""
    chunks, offset = [], 0
    for path, start, end in walk(text):
        if len(path) == depth and text[start] in "[{":
            chunks += [text[offset : start + 1], text[end - 1]]
            offset = end
        elif len(path) <= depth and text[start] not in '[{"' and end - start > 100:
            chunks += [
                text[offset:start],
                f"{float(text[start:end]):.17e}".replace("inf", "1e999"),
            ]
            offset = end
    return "".join(chunks) + text[offset:]


def set_fields(text: str, values: Mapping[str, object]) -> str:
    """Add or overwrite top-level fields of a JSON object, preserving the raw text of all other values."""
    members = {
        path[0]: text[start:end] for path, start, end in walk(text) if len(path) == 1
    }
    members |= {
        name: json.dumps(value, ensure_ascii=False, allow_nan=False)
        for name, value in values.items()
    }
    return (
        "{"
        + ",".join(f"{json.dumps(name)}:{member}" for name, member in members.items())
        + "}"
    )
