"""Parse HTML into flat lists of elements and text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, whose start and end tags delimit text blocks.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Void elements, plus the document-level wrappers html, head and body.
_VOID_AND_ROOT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Unterminated constructs match to the end of the input, so no part of it is scanned twice.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<unseen>script|style|title|textarea)[\s>].*?(?:</(?P=unseen)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>.[^<]*+)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Python rejects integer strings with thousands of digits, so long character references are
# truncated. Eight digits are enough to exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element, with the indices of its parent and nearest block-level ancestor-or-self."""

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int


# A block's text nodes, as (parent element index, text) pairs.
Block = list[tuple[int, str]]


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements in pre-order (root first) and text blocks in document order."""
    builder = _TreeBuilder()
    for token in _MARKUP.finditer(html):
        if text := token["text"]:
            builder.add_text(_decode_entities(text))
        elif token["end"]:
            builder.close(token["tag"].lower())
        elif tag := token["tag"]:
            attrs = _ATTRIBUTE.findall(token["rest"])
            builder.open(
                tag.lower(), {name.lower(): value.strip("\"'") for name, value in attrs}
            )
            if token["rest"][-2:] in ("/", " /", '"/', "'/"):
                builder.close(tag.lower())
    return builder.elements, [block for block in builder.blocks if block]


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element("body", {}, 0, 0)]
        self.blocks: list[Block] = [[]]
        self._current = 0
        self._open = Counter()
        self._after_break = False

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._holder()
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        elif tag == "a":
            self.close(tag)
        if tag not in _VOID_AND_ROOT_TAGS:
            idx = len(self.elements)
            block_idx = idx if tag in BLOCK_TAGS else self.elements[self._current].block
            self.elements.append(Element(tag, attributes, self._current, block_idx))
            self._current = idx
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            element = self.elements[self._current]
            closed_tag, self._current = element.tag, element.parent
            self._open[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._end_block()

    def add_text(self, text: str) -> None:
        is_blank = text.isspace()
        if self.blocks[-1] or not is_blank:
            self.blocks[-1].append((self._current, text))
            self._after_break &= is_blank

    def _holder(self) -> str:
        return self.elements[self.elements[self._current].block].tag

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as a space, and end the block on a second consecutive one."""
        if self._after_break:
            self._end_block()
        self.add_text(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])
