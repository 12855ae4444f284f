"""Parse HTML into containers and text blocks, dropping text that the markup flags as boilerplate."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Matches a comment, raw text element, tag or declaration, any of which may be truncated.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|iframe|noscript)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
    | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"\b(?:class|id|role|itemprop|hidden|style)\b", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article center div main section table td".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BLOCK_TAGS = {
    *_CONTAINER_TAGS,
    *_HEADING_TAGS,
    *_BOILERPLATE_TAGS,
    *"address blockquote caption dd details dl dt fieldset figcaption figure form header".split(),
    *"hgroup li ol p pre summary tbody tfoot th thead tr ul".split(),
}
_NON_TEXT_TAGS = set(
    "audio button canvas label object select svg template video".split()
)
_PARAGRAPH_SCOPE_TAGS = _BLOCK_TAGS | _NON_TEXT_TAGS

# Maps a start tag to (tags it implicitly closes, scope boundary tags). The nearest matching open
# element is closed unless a scope boundary is reached first.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {"table"}),
}

# Keywords in classes, ids and roles. Weak keywords apply only to elements with no article keyword.
_BOILERPLATE_WORDS = {
    *"ad ads adsense advert adverts advertisement advertising promo sponsor sponsored".split(),
    *"breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar".split(),
    *"banner complementary contentinfo copyright foot footer masthead sidebar topbar".split(),
    *"alert consent cookie cookies dialog disclaimer gdpr modal notice paywall popup".split(),
    *"comment comments discussion disqus replies reply respond".split(),
    *"login newsletter recommended related share sharing signup social subscribe".split(),
}
_WEAK_BOILERPLATE_WORDS = set(
    "aside rail search side tags teaser trending widget widgets".split()
)
_ARTICLE_WORDS = set(
    "article articlebody body content entry main post story text".split()
)
_ARTICLE_HEADER_WORDS = set("article entry post story".split())

# Classes with these prefixes describe the page's state or topic, not the element's role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![^\s_-])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TOKEN_WITH_DIGIT = re.compile(r"[^\s_-]*\d[^\s_-]*")

_MAX_PATH_DEPTH = 12
_ROLE_CACHE_SIZE = 10_000


@dataclass(eq=False)
class Container:
    """An element that may contain the article. `steps` is the tail of its normalised DOM path."""

    parent: Container | None
    steps: tuple[str, ...]
    named_article: bool = False

    @property
    def path(self) -> str:
        return ">".join(self.steps)


class Block(NamedTuple):
    """A paragraph, heading or other run of text between two block boundaries."""

    container: Container
    text: str
    link_chars: int
    is_heading: bool


@dataclass
class Page:
    """Containers and blocks in document order. The first container is the body."""

    containers: list[Container] = field(
        default_factory=lambda: [Container(None, ("body",))]
    )
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup and collapsing whitespace within each block."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if tag and not closing_slash:
            parser.start(tag.lower(), attributes)
        if closing_slash or (
            tag and attributes.endswith("/") and tag not in ("a", "A")
        ):
            parser.end(tag.lower())
    parser.add_text(html[position:])
    parser.end_block()
    return parser.page


class _ElementRole(NamedTuple):
    """An element's classification, derived from its start tag."""

    step: str
    is_article: bool
    is_main: bool
    is_furniture: bool
    is_unseen: bool
    is_header: bool
    is_own_header: bool


class _OpenElement(NamedTuple):
    """An open element and the state its descendants inherit."""

    tag: str
    container: Container
    unseen: bool = False
    furniture: bool = False
    in_form: bool = False
    in_header: bool = False
    in_article: bool = False
    in_heading: bool = False


# Cache roles because the same few start tags recur across the pages of a crawl.
_role_cache: dict[tuple[str, str], _ElementRole] = {}


def _get_cached_role(tag: str, attributes: str) -> _ElementRole:
    key = (
        tag,
        attributes if attributes and _RELEVANT_ATTRIBUTE.search(attributes) else "",
    )
    if key not in _role_cache:
        if len(_role_cache) >= _ROLE_CACHE_SIZE:
            _role_cache.clear()
        _role_cache[key] = _classify_element(*key)
    return _role_cache[key]


def _classify_element(tag: str, attributes: str) -> _ElementRole:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = _DESCRIPTIVE_CLASS.sub("", attrs.get("class", ""))
    # Ignore heading ids, which are anchors generated from the heading text.
    element_id = "" if tag in _HEADING_TAGS else attrs.get("id", "")
    names = " ".join(
        [classes, element_id, attrs.get("role", ""), attrs.get("itemprop", "")]
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    is_article = tag in ("article", "main") or not words.isdisjoint(_ARTICLE_WORDS)
    is_layout = "layout" in words or {"content", "sidebar", "wrap"} <= words

    path_classes = sorted(set(_TOKEN_WITH_DIGIT.sub("0", classes.lower()).split()))
    path_id = (
        f"#{_TOKEN_WITH_DIGIT.sub('0', element_id.lower())}"
        if element_id and not path_classes
        else ""
    )
    return _ElementRole(
        step=".".join([tag, *path_classes]) + path_id,
        is_article=is_article,
        is_main=tag == "main" or attrs.get("role") == "main",
        is_furniture=(
            tag in _BOILERPLATE_TAGS
            or not (is_layout or words.isdisjoint(_BOILERPLATE_WORDS))
            or not (is_article or words.isdisjoint(_WEAK_BOILERPLATE_WORDS))
        ),
        is_unseen=(
            tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attrs.get("style", "")) is not None
        ),
        is_header=tag == "header" or "header" in words,
        is_own_header=not words.isdisjoint(_ARTICLE_HEADER_WORDS),
    )


class _PageParser:
    """Tracks the stack of open elements and groups their text into blocks."""

    def __init__(self) -> None:
        self.page = Page()
        self._open = [_OpenElement("body", self.page.containers[0])]
        self._depths: defaultdict[str, int] = defaultdict(int)
        self._texts: list[str] = []
        self._link_chars = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS and self._depths["p"]:
            self._close_nearest({"p"}, _PARAGRAPH_SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        self._open.append(self._element(tag, _get_cached_role(tag, attributes)))
        self._depths[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        depth = self._depths[tag]
        if tag in _PARAGRAPH_SCOPE_TAGS or self._open[-1].tag == tag:
            while depth and self._depths[tag] == depth:
                self._pop()
        elif depth:
            self._close_nearest({tag}, _CONTAINER_TAGS)

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.unseen or element.furniture or element.in_form:
            return
        if not element.in_header or (element.in_article and element.in_heading):
            if "&" in text:
                text = unescape(
                    _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._texts.append(text)
            self._link_chars += len(text.strip()) if self._depths["a"] else 0

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            self.page.blocks.append(
                Block(element.container, text, link_chars, element.in_heading)
            )
        self._texts, self._link_chars = [], 0

    def _pop(self) -> None:
        if self._open[-1].tag in _BLOCK_TAGS:
            self.end_block()
        self._depths[self._open.pop().tag] -= 1

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        if not any(map(self._depths.get, tags)):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._pop()
                return
            if self._open[depth].tag in boundary_tags:
                return

    def _element(self, tag: str, role: _ElementRole) -> _OpenElement:
        parent = self._open[-1]
        container = parent.container
        if tag in _CONTAINER_TAGS:
            steps = (*container.steps, role.step)[-_MAX_PATH_DEPTH:]
            container = Container(container, steps, role.is_article)
            self.page.containers.append(container)

        # Some sites wrap the whole page in a form, or in a layout element named after its sidebar.
        in_page_header = parent.in_header or (role.is_header and not role.is_own_header)
        is_article_container = role.is_article and tag in _CONTAINER_TAGS
        return _OpenElement(
            tag,
            container,
            unseen=parent.unseen or role.is_unseen,
            furniture=not role.is_main and (parent.furniture or role.is_furniture),
            in_form=tag == "form" or (parent.in_form and not is_article_container),
            in_header=not role.is_main and (parent.in_header or role.is_header),
            in_article=parent.in_article or (role.is_article and not in_page_header),
            in_heading=parent.in_heading or tag in _HEADING_TAGS,
        )
