"""Convert wildcard patterns to regular expressions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_GLOB_TOKEN = re.compile(
    r"\[(?P<negated>\^?)(?P<members>(?:\\.|[^\]\\])+)\]|\\(?P<escaped>.)|.", re.DOTALL
)
_CHAR_CLASS_TOKEN = re.compile(r"\\?(.)(?:-\\?(.))?", re.DOTALL)


def _escape_character(character: str) -> str:
    return character if character.isalnum() else f"\\x{{{ord(character):x}}}"


def _glob_token_to_regex(part: re.Match) -> str:
    if part["members"]:
        ranges = (
            sorted((first, last or first))
            for first, last in _CHAR_CLASS_TOKEN.findall(part["members"])
        )
        return f"[{part['negated']}{''.join(f'{_escape_character(low)}-{_escape_character(high)}' for low, high in ranges)}]"
    return {"*": ".*", "?": "."}.get(part[0]) or _escape_character(
        part["escaped"] or part[0]
    )


def matches_glob(text: Column, pattern: str) -> Column:
    """Match all of `text` against a glob: `*` is any sequence, `?` one character, `[a-c]` or `[^a]` a character class."""
    return text.rlike(rf"(?s)\A{_GLOB_TOKEN.sub(_glob_token_to_regex, pattern)}\z")


def escape_regex(text: Column) -> Column:
    """Escape `text` for use as a literal in a regular expression."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def normalize_topic_key(key: Column) -> Column:
    """Add a leading dot to a non-empty topic key so `topic_regex` can distinguish zero words from an empty word."""
    return F.when(key == "", "").otherwise(F.concat(F.lit("."), key))


def topic_regex(pattern: Column) -> Column:
    """Convert a topic pattern to a regex for keys from `normalize_topic_key`: `*` matches one word, `#` zero or more."""

    def word_to_regex(word: Column) -> Column:
        literal = F.concat(F.lit(r"\."), escape_regex(word))
        return (
            F.when(word == "*", r"\.[^.]*+")
            .when(word == "#", r"(?:\..*)?")
            .otherwise(literal)
        )

    regex = F.when(pattern == "", "").otherwise(
        F.array_join(F.transform(F.split(pattern, r"\."), word_to_regex), "")
    )
    return F.concat(F.lit(r"(?s)\A"), regex, F.lit(r"\z"))
