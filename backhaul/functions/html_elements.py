"""Parse possibly malformed HTML into a flat list of elements with start and end positions.

Spark's XPath functions require well-formed XML. `html.parser` tokenizes any page, but doesn't infer where an element
ends if its end tag is missing or misplaced. This module adds only that; it has no DOM tree or selector support.
"""

import itertools
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import escape, unescape
from html.entities import html5
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from backhaul.functions.pieces import BLOCK_BYTES, iter_bounded_batches

_ELEMENTS_SCHEMA = """array<struct<
    tag:string, attributes:map<string,string>, parent:long, from_end:int, start:long, end:long,
    text_start:int, text_end:int, page_text:binary>>"""


def _make_tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
_VOID_TAGS = _make_tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_FORMATTING_TAGS = _make_tag_set(
    "a b big code em font i nobr s small strike strong tt u"
)
_RAW_TEXT_TAGS = _make_tag_set(
    "iframe noembed noframes script style textarea title xmp"
)
_FOREIGN_TAGS = _make_tag_set("math svg")
_HEADING_TAGS = _make_tag_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _make_tag_set(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hr li main menu nav ol p pre section summary table ul"""
)
_SCOPE_TAGS = _make_tag_set("caption object table td template th")
_TABLE_SCOPE_TAGS = _make_tag_set("table template")
_TABLE_PART_TAGS = _make_tag_set("caption tbody td tfoot th thead tr")
_STRUCTURAL_TAGS = _BLOCK_TAGS | _SCOPE_TAGS | _TABLE_PART_TAGS | {"button"}

# Each rule is a (target tags, scope boundary) pair. A start or end tag closes the nearest open target element,
# unless a boundary element lies in between.
_PARAGRAPH_CLOSE_RULE = ({"p"}, _SCOPE_TAGS | {"button"})
_START_TAG_CLOSE_RULES = {
    **dict.fromkeys(_TABLE_PART_TAGS, (_TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)),
    **{
        tag: ({tag, "caption", "td", "th"}, _TABLE_SCOPE_TAGS)
        for tag in ("td", "th", "tr")
    },
    **{
        tag: (tags, _STRUCTURAL_TAGS - {"address", "div", "p"})
        for tags in ({"li"}, {"dd", "dt"})
        for tag in tags
    },
    "button": ({"button"}, _SCOPE_TAGS),
    "option": ({"option"}, _STRUCTURAL_TAGS),
}
_END_TAG_CLOSE_RULES = {
    **{
        tag: (
            {tag},
            (
                _TABLE_SCOPE_TAGS
                if tag in _TABLE_PART_TAGS | _TABLE_SCOPE_TAGS
                else _SCOPE_TAGS
            ),
        )
        for tag in _STRUCTURAL_TAGS | _FORMATTING_TAGS
    },
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _SCOPE_TAGS)),
    "p": _PARAGRAPH_CLOSE_RULE,
    "li": ({"li"}, _SCOPE_TAGS | {"ol", "ul"}),
    "template": ({"template"}, frozenset()),
}
_SCOPE_BOUNDARIES = {
    _FOREIGN_TAGS,
    *(
        boundary
        for _, boundary in (
            *_START_TAG_CLOSE_RULES.values(),
            *_END_TAG_CLOSE_RULES.values(),
        )
    ),
}
_GROUPS_BY_TAG = {
    tag: (tag, *(tags for tags in _SCOPE_BOUNDARIES if tag in tags))
    for tag in _STRUCTURAL_TAGS | _FOREIGN_TAGS
}

# Browsers reopen every unclosed formatting element in every later block, which causes quadratic growth. This caps
# both the number of elements carried over and the total size of their copied attributes, as a multiple of page length.
_MAX_REPEATS = 8

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+>"""
_RAW_TEXT_TAG_PATTERN = (
    rf"(?!title\s*/>)(?:{'|'.join(sorted(_RAW_TEXT_TAGS))})(?=[\s/>])"
)
_MARKUP = re.compile(
    rf"""(?P<plain>(?:[^<]++ | </[a-z][^\s/>]*+> | <(?!{_RAW_TEXT_TAG_PATTERN})[a-z]{_TAG_REST})++)
    | (?P<opening><(?P<holder>{_RAW_TEXT_TAG_PATTERN}){_TAG_REST}) (?P<text>.*?) (?=</(?P=holder)[\s/>]|\Z)
    | (?P<ending></[a-z][^\s/>]*+){_TAG_REST}
    | <!--(?:-?>|.*?(?:--!?>|\Z)) | </?[a-z].* | <(?:[!?]|/(?!\Z))[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Ampersands and non-ASCII whitespace (not a separator in HTML) are escaped so they pass through the parser unchanged.
_PROTECTED_CHARS = re.compile(
    r"[&\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)
_UNTERMINATED_ENTITY = re.compile(r"&([A-Za-z0-9]++)(?!;)(=?)")
_LONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _normalize_markup(markup: re.Match) -> str:
    """Reduce markup to plain tags and text; `html.parser` versions differ on comments, scripts and incomplete tags."""
    if raw_text_tag := markup["holder"]:
        has_entities = raw_text_tag.lower() in ("textarea", "title")
        return markup["opening"] + (
            markup["text"].replace("<", "&lt;")
            if has_entities
            else escape(markup["text"])
        )
    return markup["plain"] or (
        f"{markup['ending']}>" if markup["ending"] else "<!---->"
    )


def _decode_entities(text: str, in_attribute: bool = False) -> str:
    def escape_non_entity(match: re.Match) -> str:
        # In an attribute, the "&reg" in "?a=1&region=2" is not an entity.
        return (
            match[0] if match[1] in html5 and not match[2] else f"&amp;{match[0][1:]}"
        )

    if "&" not in text:
        return text
    # Truncate numeric entities: eight digits already exceed the Unicode range, and `int` rejects thousands of digits.
    return unescape(
        _LONG_ENTITY.sub(
            r"&#\1",
            _UNTERMINATED_ENTITY.sub(escape_non_entity, text) if in_attribute else text,
        )
    )


class _ElementParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, html: str):
        super().__init__()
        self.elements = []
        self._open = []
        self._interrupted = []
        self._text = bytearray()
        self._clock = itertools.count(step=2)
        self._allowance = _MAX_REPEATS * len(html)
        # Index open element depths by tag and scope boundary so lookups don't scan the stack.
        self._depths = defaultdict(lambda: [0])
        self._start("", {})
        normalized_html = _MARKUP.sub(
            _normalize_markup, html.replace("\r\n", "\n").replace("\r", "\n")
        )
        self.feed(
            _PROTECTED_CHARS.sub(lambda match: f"&#{ord(match[0])};", normalized_html)
        )
        self.close()
        self._end_from(0)
        self.elements[0]["page_text"], sibling_counters = bytes(
            self._text
        ), defaultdict(lambda: itertools.count(1))
        for element in reversed(self.elements):
            element["from_end"] = next(sibling_counters[element["parent"]])

    def handle_data(self, data: str) -> None:
        if self._open[-1]["tag"] not in _RAW_TEXT_TAGS:
            self._resume_formatting()
        if not self._depths["template"][-1]:
            self._text += _decode_entities(data).encode()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _TABLE_PART_TAGS and not self._depths[_TABLE_SCOPE_TAGS][-1]:
            return
        if tag == "a" and (self._depths[tag][-1] or self._interrupted):
            self.handle_endtag(tag)
        while tag in _START_TAG_CLOSE_RULES and self._end_nearest(
            *_START_TAG_CLOSE_RULES[tag]
        ):
            pass
        if tag in _BLOCK_TAGS and self._depths["p"][-1]:
            self._end_nearest(*_PARAGRAPH_CLOSE_RULE)
        if tag in _HEADING_TAGS and self._open[-1]["tag"] in _HEADING_TAGS:
            self._end_from(len(self._open) - 1)
        if tag not in _STRUCTURAL_TAGS and tag not in _RAW_TEXT_TAGS:
            self._resume_formatting()
        self._start(
            tag,
            {
                name: _decode_entities(value or "", in_attribute=True)
                for name, value in reversed(attrs)
            },
        )
        if tag in _VOID_TAGS:
            self._end_from(len(self._open) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self._depths[_FOREIGN_TAGS][-1] > self._depths[_STRUCTURAL_TAGS][-1]:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        if tag == self._open[-1]["tag"] and not self._interrupted:
            self._end_from(len(self._open) - 1)
        elif pending := [
            element for element in self._interrupted if element["tag"] == tag
        ]:
            self._interrupted.remove(pending[-1])
        elif (
            tag in _FORMATTING_TAGS
            and self._depths[_STRUCTURAL_TAGS][-1]
            > self._depths[tag][-1]
            > self._depths[_SCOPE_TAGS][-1]
        ):
            self._split_at_block(self._depths[tag].pop())
        else:
            self._end_nearest(
                *_END_TAG_CLOSE_RULES.get(tag, ((tag,), _STRUCTURAL_TAGS))
            )

    def _list(self, element: dict) -> None:
        # A template's content is not part of the page.
        if not self._depths["template"][-1]:
            self.elements.append(element)

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        element = {
            "tag": tag,
            "attributes": attributes,
            "start": next(self._clock),
            "text_start": len(self._text),
        }
        element["parent"] = self._open[-1]["start"] if self._open else None
        self._list(element)
        for group in _GROUPS_BY_TAG.get(tag, (tag,)):
            self._depths[group].append(len(self._open))
        self._open.append(element)

    def _end_from(self, depth: int) -> list[dict]:
        """Close and return the open elements at `depth` or deeper. None on the stack marks an already closed one."""
        closed = []
        while len(self._open) > depth or self._open[-1:] == [None]:
            if element := self._open.pop():
                element["end"], element["text_end"] = next(self._clock), len(self._text)
                for group in _GROUPS_BY_TAG.get(element["tag"], (element["tag"],)):
                    self._depths[group].pop()
                closed.append(element)
        return closed[::-1]

    def _end_nearest(self, tags: Collection[str], boundary: frozenset[str]) -> bool:
        depth = max([self._depths[tag][-1] for tag in tags])
        if not depth or depth < self._depths[boundary][-1]:
            return False
        closed, *descendants = self._end_from(depth)
        if closed["tag"] in _SCOPE_TAGS or closed["tag"] in _TABLE_PART_TAGS:
            self._interrupted = []
        elif descendants:
            self._interrupt(descendants)
        return True

    def _interrupt(self, implicitly_closed: list[dict]) -> None:
        formatting = [
            element
            for element in implicitly_closed
            if element["tag"] in _FORMATTING_TAGS
        ]
        self._interrupted = (formatting + self._interrupted)[:_MAX_REPEATS]

    def _resume_formatting(self) -> None:
        while self._interrupted:
            element = self._interrupted.pop(0)
            if self._allowance > 0:
                self._allowance -= sum(
                    len(name) + len(value)
                    for name, value in element["attributes"].items()
                )
                self._start(element["tag"], element["attributes"])

    def _split_at_block(self, depth: int) -> None:
        """Close a formatting element before the blocks still open inside it, wrapping their content so far in clones."""
        depths = self._depths[_STRUCTURAL_TAGS]
        self._interrupt(self._end_from(depths[-1] + 1))
        element, self._open[depth], first = (
            self._open[depth],
            None,
            bisect(depths, depth),
        )
        for block in (
            self._open[block_depth]
            for block_depth in depths[first : first + _MAX_REPEATS]
        ):
            element["end"], element["text_end"] = block["start"], block["text_start"]
            block["parent"] = element["parent"]
            element = dict(
                element,
                parent=block["start"],
                start=block["start"] + 1,
                text_start=block["text_start"],
            )
            self._list(element)
        element["end"], element["text_end"] = next(self._clock), len(self._text)


def elements(html: Column) -> Column:
    """Parse a page into a flat array of all its elements, starting with an unnamed synthetic root.

    `start` and `end` are positions in document order, so an element's descendants are those that start between them.
    `parent` is the parent's `start`, and `from_end` is 1 for a last child. An element's text is the byte range from
    `text_start` to `text_end` of the root's `page_text`.
    """
    spark_type = DataType.fromDDL(_ELEMENTS_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def parse_elements_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for pages in iter_bounded_batches(
                ((page.as_py() or "",) for page in batch), BLOCK_BYTES
            ):
                yield pa.array(
                    [_ElementParser(page).elements for (page,) in pages], arrow_type
                )

    return parse_elements_udf(html)
