"""Text and element extraction from HTML pages.

``elements`` parses a page into an array of structs that the lookup functions query, so
extraction rules are ordinary column expressions.
"""

import contextlib
import html
import html.entities
import re
from collections.abc import Collection
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tastetape.functions.text import collapse_whitespace, null_unless_matches

# Matches a comment, a script or style element with its content, or any other tag, even if unclosed.
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style)(?![^\s/>]).*?(?:</\1(?![^\s/>])[^>]*>?|\z)"
    r"|<[a-z/!][^>]*>?"
)
_ENTITY_PATTERN = re.compile(r"&(#[0-9]{1,20};|#[xX][0-9a-fA-F]{1,20};|\w+;)")
_ELEMENTS_SCHEMA = """array<struct<
    tag: string, attributes: map<string, string>, text: string, position: int, parent: int, descendants: int
>>"""

_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}
# Maps each start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "p": {"p"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class Selector(NamedTuple):
    """Matches elements by tag and, optionally, an attribute token such as a CSS class."""

    tag: str
    attribute: str | None = None
    token: str | None = None

    def accepts(self, element: Column) -> Column:
        tag_matches = element["tag"] == self.tag
        if self.attribute is None:
            return tag_matches
        tokens = F.split(
            F.coalesce(element["attributes"][self.attribute], F.lit("")), r"\s+"
        )
        return tag_matches & F.array_contains(tokens, self.token)


class _ElementCollector(HTMLParser):
    """Collects a page's elements with the requested tags in document order."""

    def __init__(self, text_tags: Collection[str], other_tags: Collection[str]):
        super().__init__()
        self.found = []
        self._text_tags = text_tags
        self._other_tags = other_tags
        self._open = []
        self._texts = []

    def handle_starttag(self, tag, attrs):
        while self._open and self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self.end_from(len(self._open) - 1)
        element = None
        if tag in self._text_tags or tag in self._other_tags:
            parent = next(
                (
                    ancestor["position"]
                    for _, ancestor, _ in reversed(self._open)
                    if ancestor
                ),
                0,
            )
            attributes = list(dict(reversed(attrs)).items())
            element = dict(
                tag=tag,
                attributes=attributes,
                position=len(self.found) + 1,
                parent=parent,
            )
            self.found.append(element)
        self._open.append((tag, element, len(self._texts)))
        if tag in _VOID_TAGS:
            self.end_from(len(self._open) - 1)

    def handle_endtag(self, tag):
        for depth in reversed(range(len(self._open))):
            if self._open[depth][0] == tag:
                self.end_from(depth)
                break

    def handle_data(self, data):
        if not self._open or self._open[-1][0] not in ("script", "style"):
            self._texts.append(data)

    def end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element, text_start = self._open.pop()
            if element:
                element["descendants"] = len(self.found) - element["position"]
                if tag in self._text_tags:
                    element["text"] = " ".join(
                        "".join(self._texts[text_start:]).split()
                    )


def elements(
    page: Column | str, text_tags: Collection[str], other_tags: Collection[str] = ()
) -> Column:
    """Extract elements with the given tags, including the visible text of those in ``text_tags``.

    If parsing fails, return the elements collected before the error.
    """
    return_type = DataType.fromDDL(_ELEMENTS_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    def parse(markup: str | None) -> list[dict]:
        collector = _ElementCollector(text_tags, other_tags)
        with contextlib.suppress(AssertionError, ValueError):
            collector.feed(markup or "")
            collector.close()
        collector.end_from(0)
        return collector.found

    @F.arrow_udf(return_type)
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array([parse(markup) for markup in pages.to_pylist()], arrow_type)

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into downstream filters and parse pages twice.
    return parse_pages.asNondeterministic()(F.make_valid_utf8(page))


def find_all(candidates: Column, selector: Selector) -> Column:
    """Return all elements matching ``selector``, in document order."""
    return F.filter(candidates, lambda element: selector.accepts(element))


def find_first(candidates: Column, selector: Selector) -> Column:
    """Return the first element matching ``selector``, or null."""
    return F.get(find_all(candidates, selector), 0)


def descendants(page: Column, element: Column) -> Column:
    """Return the elements of ``page`` nested inside ``element`` at any depth."""
    return F.slice(page, element["position"] + 1, element["descendants"])


def decode_entities(text: Column | str) -> Column:
    """Decode semicolon-terminated named and numeric entities in a single pass, leaving unknown ones unchanged."""

    def decode(entity: re.Match) -> str:
        name = entity[1]
        return (
            html.unescape(entity[0])
            if name[0] == "#"
            else html.entities.html5.get(name, entity[0])
        )

    @F.arrow_udf("string")
    def decode_texts(texts: pa.Array) -> pa.Array:
        has_entity = texts.is_valid()
        decoded = pa.array(
            [
                _ENTITY_PATTERN.sub(decode, value)
                for value in texts.drop_null().to_pylist()
            ],
            texts.type,
        )
        return pc.replace_with_mask(texts, has_entity, decoded)

    # Only strings containing an entity are serialized to the Python worker.
    return F.coalesce(decode_texts(null_unless_matches(text, "&[#A-Za-z0-9]+;")), text)


def plain_text(page: Column | str) -> Column:
    """Extract a page's text, replacing tags, comments, scripts and styles with spaces."""
    return collapse_whitespace(
        decode_entities(F.regexp_replace(page, _MARKUP_PATTERN, " "))
    )
