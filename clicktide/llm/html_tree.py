"""Parse HTML, including malformed markup, into block elements and their text paragraphs.

Parsing is iterative and takes linear time and memory, so no limit on page size or nesting depth is needed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from clicktide.llm.html_roles import Role, classify_element

# Standard HTML elements, grouped by parsing behavior.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark math nobr picture q "
    "rb rp rt rtc ruby s samp select small span strike strong sub sup svg time tt u var".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Matches a comment, declaration or tag. End of input also terminates each, so a match never fails after a long scan.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?:[!?]|/(?![a-zA-Z]))[^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_SCRIPT_MARK = re.compile(r"<!(?=--)|-->|</?script(?=[\s/>])", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Block:
    """A block element. Its metrics cover the whole subtree and are populated when the page is scored."""

    tag: str
    role: str
    attributes: str
    parent: "Block | None" = field(repr=False)
    has_blocks: bool = False
    has_end_tag: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    points: float = 0.0


@dataclass
class Paragraph:
    """The text between two block boundaries, with entities decoded and whitespace collapsed."""

    block: Block
    text: str
    link_chars: int
    links: int


@dataclass
class _Element:
    """An open element, the innermost ``block`` enclosing its text, and whether that text is excluded."""

    tag: str | None
    block: Block
    muted: bool


def _decode_entities(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _find_script_end(html: str, position: int) -> int:
    """Return the offset where a script ends, skipping the end tags of scripts nested in an HTML comment."""
    in_comment = in_nested_script = False
    for match in _SCRIPT_MARK.finditer(html, position):
        if match[0] == "<!":
            in_comment = True
        elif match[0] == "-->":
            in_comment = in_nested_script = False
        elif not match[0].startswith("</"):
            in_nested_script = in_comment
        elif in_nested_script:
            in_nested_script = False
        else:
            return match.start()
    return len(html)


def _find_raw_text_end(html: str, position: int, tag: str) -> int:
    return (
        _find_script_end(html, position)
        if tag == "script"
        else _RAW_TEXT_END[tag].search(html, position).start()
    )


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag is self-closing. A trailing slash in an unquoted value is part of the value."""
    return attributes[-2:] in ("/", " /", '"/', "'/")


def _tokenize(html: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield ``(preceding_text, tag, is_end_tag, attributes)`` for each tag, skipping raw text elements."""
    position = 0
    while markup := _MARKUP.search(html, position):
        slash, name, attributes = markup.groups()
        tag = name and name.lower()
        text = html[position : markup.start()]
        position = markup.end()
        if tag in RAW_TEXT_TAGS:
            if not slash and not _is_self_closing(attributes):
                position = _find_raw_text_end(html, position, tag)
            tag = None
        yield text, tag, bool(slash), attributes
    yield html[position:], None, False, ""


class Page:
    """A parsed page: its ``blocks``, parents before children, and its ``paragraphs`` in document order.

    Excludes text that a browser would not render and text in inline boilerplate such as buttons.
    """

    def __init__(self, html: str):
        self.blocks = [Block("", Role.PLAIN, "", None)]
        self.paragraphs: list[Paragraph] = []
        self._open = [_Element(None, self.blocks[0], False)]
        # Maps each tag to its indexes in the stack of open elements.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces = []
        self._link_chars = 0
        self._links = 0
        for text, tag, is_end_tag, attributes in _tokenize(html):
            if text and not self._open[-1].muted:
                self._add_text(_decode_entities(text))
            if tag in VOID_TAGS or is_end_tag and tag == "p" and not self._depths["p"]:
                self._add_void(tag)
            elif tag and is_end_tag:
                self._close(tag)
            elif tag and tag != "head":
                self._start(tag, attributes)
        self._end_paragraph()

    def _add_text(self, text: str) -> None:
        self._pieces.append(text)
        if self._depths["a"]:
            self._link_chars += len(" ".join(text.split()))

    def _add_void(self, tag: str) -> None:
        if tag in ("br", "hr", "p") and not self._open[-1].muted:
            self._pieces.append(" ")

    def _end_paragraph(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.paragraphs.append(
                Paragraph(
                    self._open[-1].block,
                    text,
                    min(self._link_chars, len(text)),
                    self._links,
                )
            )
        self._pieces, self._link_chars, self._links = [], 0, 0

    def _start(self, tag: str, attributes: str) -> None:
        is_inline = tag in INLINE_TAGS or self._depths["math"]
        if tag == "a":
            # Links cannot be nested, so close any link that is still open.
            self._close("a")
            if "href" not in attributes.lower():
                return
            self._links += 1
        elif not (is_inline or self._depths["svg"] or self._depths["select"]):
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                enclosing_tag := self._open[-1].block.tag
            ) == "p" or enclosing_tag in tags_to_close:
                self._close(enclosing_tag)
        block = self._open[-1].block
        is_excluded = self._open[-1].muted
        # In code blocks, class names such as "comment" are only used for syntax highlighting.
        role = classify_element(
            tag, "" if self._depths["pre"] or self._depths["code"] else attributes
        )
        if is_excluded or role == Role.INVISIBLE or is_inline:
            is_excluded = is_excluded or role not in Role.WANTED
        else:
            self._end_paragraph()
            block.has_blocks = True
            block = Block(tag, role, attributes, block)
            self.blocks.append(block)
        self._depths[tag].append(len(self._open))
        self._open.append(_Element(tag, block, is_excluded))
        if _is_self_closing(attributes):
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its open descendants. Unmatched end tags are ignored.

        As in a browser, closing an inline element does not close a block opened inside it.
        """
        if not self._depths[tag]:
            return
        depth = self._depths[tag].pop()
        element = self._open[depth]
        element.tag = None
        if element.block is not self._open[depth - 1].block:
            element.block.has_end_tag = True
            self._end_paragraph()
        elif element.block is not self._open[-1].block:
            return
        for inner in self._open[depth:]:
            if inner.tag:
                self._depths[inner.tag].pop()
        del self._open[depth:]
