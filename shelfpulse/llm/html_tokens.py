"""Tokenize a web page into tags and text blocks, each with a class that can be weighted.

Parsing is as lenient as in a browser: elements may be left unclosed, and unmatched end tags are
ignored. An element whose markup identifies it as boilerplate is collapsed to a single tag.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP = re.compile(
    r"""
      <!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Tag names grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
_CONTROL_TAGS = set(
    "audio button canvas input label object select svg template video".split()
)
_DOCUMENT_TAGS = set("base body head html link meta".split())
_PROSE_TAGS = set("blockquote br caption figcaption h1 h2 h3 h4 h5 h6 hr p pre".split())
_LIST_TAGS = set("dd dl dt figure li ol table tbody td tfoot th thead tr ul".split())
_BOILERPLATE_TAGS = (
    set("aside dialog footer form header menu nav".split()) | _CONTROL_TAGS
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog aside banner"
    " breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " copyright dialog disqus foot footer gdpr header login masthead menu menubar modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies reply respond"
    " search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " widget".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe content and do not indicate boilerplate.
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"


class Token(NamedTuple):
    """A text block, or a tag if the word count ``words`` is 0.

    ``zone`` is its location relative to the article or main section, if the page marks one up.
    """

    zone: str
    kind: str
    words: int = 0
    text: str = ""


class _Element:
    def __init__(self, name: str, raw_attrs: str = "", parent: _Element | None = None):
        pairs = _ATTRIBUTE.findall(raw_attrs)
        attrs = {key.lower(): value.strip("\"'") for key, value in pairs}
        self.name, self.parent = name, parent
        self.role = attrs["role"] if attrs.get("role") in ("main", "article") else name
        self.is_inline = name in _INLINE_TAGS or name in _CONTROL_TAGS
        self.block = parent.block if self.is_inline else self
        self.is_link = "href" in attrs or bool(parent and parent.is_link)
        self.in_article = self.role == "article" or bool(parent and parent.in_article)
        self.is_furniture = self._declares_furniture(attrs)
        self.is_dropped = self.is_frame = False
        self.blocks: set[str] = set()
        self.holds_title = name == "h1"
        self.words = 0
        self.zone = UNMARKED

    def _declares_furniture(self, attrs: dict[str, str]) -> bool:
        if self.role in ("html", "body", "main"):
            return False
        if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
            return True
        indicators = {self.name} & _BOILERPLATE_TAGS
        for name in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            indicators |= (
                set() if words & _MODIFIER_WORDS else words & _BOILERPLATE_WORDS
            )
        # An article's header contains its title, and page builders wrap its text in widgets.
        return bool(
            indicators - {"header", "widget"} if self.in_article else indicators
        )

    def tag_kind(self) -> str:
        """Classify the tag. Text-only containers are boxes beside a <p> or at the top level."""
        if self.is_furniture:
            return "furniture"
        if self.name in _PROSE_TAGS:
            return "paragraph"
        if self.name in _LIST_TAGS and not (self.name == "td" and self.blocks):
            return "list"
        if self.blocks or self.name in _DOCUMENT_TAGS:
            return "container"
        parent_block = self.parent.block
        return (
            "box"
            if "p" in parent_block.blocks or parent_block.name in _DOCUMENT_TAGS
            else "paragraph"
        )


def tokenize_page(page: str) -> list[Token]:
    """Return a page's tokens in order, with HTML entities decoded and whitespace collapsed."""
    elements, events = _parse_html(page)
    _drop_boilerplate(elements)
    _assign_zones(elements)

    tokens, fragments = [], []
    for element, text in events:
        if text is not None:
            fragments += [] if element.is_dropped else [(element, text)]
        elif not element.is_inline and not element.parent.is_dropped:
            tokens += _block(fragments)
            fragments = []
            tag = Token(element.parent.zone, element.tag_kind())
            tokens += [] if element.is_furniture and tokens[-1:] == [tag] else [tag]
    return tokens + _block(fragments)


def _parse_html(page: str) -> tuple[list[_Element], list[tuple[_Element, str | None]]]:
    """Return the elements (parents first) and parse events. Text is None for start and end tags."""
    elements = [_Element("html")]
    events = []
    position = 0
    stack, open_counts = elements[:], Counter()

    def add_text(raw: str) -> None:
        if raw:
            events.append((stack[-1], _decode_entities(raw)))
            stack[-1].words += 0 if stack[-1].is_link else len(raw.split())

    def close_tag(name: str) -> None:
        while open_counts[name]:
            element = stack.pop()
            open_counts[element.name] -= 1
            events.append((element, None))
            if element.name == name:
                return

    for markup in _MARKUP.finditer(page):
        add_text(page[position : markup.start()])
        position = markup.end()
        _, is_end_tag, name, raw_attrs = markup.groups()
        if not name:
            continue
        name = name.lower()
        if is_end_tag and name != "br":
            close_tag(name)
            continue
        is_block = not (
            name in _INLINE_TAGS or name in _CONTROL_TAGS or name in _VOID_TAGS
        )
        if is_block and stack[-1].block.name == "p":
            close_tag("p")
        if stack[-1].block.name in _IMPLIED_END_TAGS.get(name, ()):
            close_tag(stack[-1].block.name)
        elements.append(_Element(name, raw_attrs, stack[-1]))
        events.append((elements[-1], None))
        if name not in _VOID_TAGS and not (
            raw_attrs.endswith("/") and name in _CONTROL_TAGS
        ):
            stack.append(elements[-1])
            open_counts[name] += 1
    add_text(page[position:])
    return elements, events


def _decode_entities(raw: str) -> str:
    # No code point has that many digits, and Python raises an error on very long integer strings.
    return html.unescape(re.sub(r"&#\d{100,};?", "�", raw)) if "&" in raw else raw


def _drop_boilerplate(elements: list[_Element]) -> None:
    """Drop boilerplate subtrees, except wrappers of the main section or of a titled article."""
    for element in reversed(elements[1:]):
        element.is_frame |= element.role == "main"
        element.is_frame |= element.role == "article" and element.holds_title
        element.parent.is_frame |= element.is_frame
        element.parent.holds_title |= element.holds_title
        if not (element.is_inline or element.name in _VOID_TAGS):
            element.parent.block.blocks.add(element.name)
    for element in elements[1:]:
        element.is_furniture &= not element.is_frame or element.name in (
            "aside",
            "footer",
        )
        element.is_dropped = element.is_furniture or element.parent.is_dropped


def _assign_zones(elements: list[_Element]) -> None:
    """Assign zones relative to the largest article, falling back to the innermost main section.

    A candidate needs a title or a third of the words. Any element with both is a main section.
    """
    for element in reversed(elements[1:]):
        element.parent.words += 0 if element.is_dropped else element.words
    non_empty = [
        element for element in elements[1:] if element.words and not element.is_dropped
    ]
    large = {element for element in non_empty if 3 * element.words >= elements[0].words}
    eligible = [el for el in non_empty if el.holds_title or el in large]
    candidates = [el for el in eligible if el.role == "article"]
    main_sections = [
        el for el in eligible if el.role == "main" or el.holds_title and el in large
    ]
    candidates = candidates or main_sections[-1:]
    if candidates:
        content_root = max(candidates, key=lambda el: (el.holds_title, el.words))
        elements[0].zone = OUTSIDE
        content_zone = INSIDE if content_root.role == "article" else UNMARKED
        for element in elements[1:]:
            element.zone = (
                content_zone if element is content_root else element.parent.zone
            )


def _block(fragments: list[tuple[_Element, str]]) -> list[Token]:
    """Merge text fragments separated only by inline tags into one token, or none if blank."""
    words = "".join(text for _, text in fragments).split()
    if not words:
        return []
    link_word_count = sum(
        len(text.split()) for element, text in fragments if element.is_link
    )
    block = fragments[0][0].block
    if block.name in _PROSE_TAGS:
        kind = "linked prose" if link_word_count >= len(words) else "prose"
    else:
        kind = "links" if 2 * link_word_count > len(words) else "loose text"
    return [Token(block.zone, kind, len(words), " ".join(words))]
