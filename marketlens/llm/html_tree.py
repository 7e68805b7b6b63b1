"""Parse HTML into an element tree rooted at the body and a list of text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories. All other elements are treated as inline.
HEADINGS = _names("h1 h2 h3 h4 h5 h6")
_PARAGRAPHS = HEADINGS | _names(
    "address blockquote caption dd dl dt figcaption figure hr li ol p pre summary ul"
)
_CONTAINERS = _names(
    "article aside body center details dialog div fieldset footer form header hgroup main menu nav section"
    " table tbody td tfoot th thead tr"
)
_BLOCKS = _PARAGRAPHS | _CONTAINERS
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _names(
    "audio canvas datalist iframe noscript object script select style svg template textarea title video"
)
_DOCUMENT_TAGS = _names("html head body base link meta")

# Maps a start tag to the elements it implicitly closes and the scope boundaries that prevent closing them.
_IMPLIED_END_TAGS = {
    "a": (("a",), ("table",)),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = _names("aside button dialog footer menu nav")
_BOILERPLATE_ROLES = _names(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _names(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments consent"
    " cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar"
)
_MODIFIER_WORDS = _names("category has no tag with without")
_NAMING_ATTRIBUTES = ("class", "id", "itemprop")

# Captions that introduce reader comments, ads or related content.
_BOILERPLATE_CAPTION = re.compile(
    r"\W*(?:\d+ (?:comments?|repl(?:y|ies)|responses?)|(?:readers?\W* |user )?comments(?: \(\d+)?"
    r"|(?:leave|post|add) a (?:comment|reply)|advertisement|sponsored(?: content| links)?"
    r"|related (?:articles|posts|stories))\W*",
    re.IGNORECASE,
)
_MAX_CAPTION_CHARS = 40

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")
_WRAPPER_TEXT_RATIO = 2 / 3


@dataclass(slots=True, eq=False)
class Node:
    """An HTML element. All counts except ``own_chars`` cover its entire subtree."""

    tag: str
    parent: Node | None = None
    number: int = 0
    classes: str = ""
    children: list[Node] = field(default_factory=list)
    in_link: bool = False
    is_unseen: bool = False
    is_furniture: bool = False
    is_suspect: bool = False
    holds_title: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    best: Node = field(init=False)

    def __post_init__(self) -> None:
        self.best = self

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINERS

    @property
    def is_paragraph(self) -> bool:
        return self.tag in _PARAGRAPHS

    @property
    def is_block(self) -> bool:
        return self.tag in _BLOCKS

    def is_like(self, other: Node) -> bool:
        """Return whether both nodes have the same tag and classes. Only sections can match without a class."""
        return (self.tag, self.classes) == (other.tag, other.classes) and (
            self.tag == "section" or bool(self.classes)
        )

    def path(self) -> Iterator[Node]:
        """Yield this node and its ancestors, up to and including the body."""
        node = self
        while node:
            yield node
            node = node.parent


def _has_boilerplate_name(names: str, in_article: bool) -> bool:
    for name in names.split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if not words & _MODIFIER_WORDS and (
            words & _BOILERPLATE_WORDS or "header" in words and not in_article
        ):
            return True
    return False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body")]
        self.blocks: list[list[tuple[Node, str]]] = [[]]
        self._open = self.nodes[:]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def _depth(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            node = self._open.pop()
            self._depths[node.tag].pop()
            self._break_at(node)

    def _break_at(self, node: Node) -> None:
        if node.is_block and self.blocks[-1] and not node.is_unseen:
            self.blocks.append([])

    def _add(self, tag: str, attributes: dict[str, str | None]) -> Node:
        parent = self._open[-1]
        node = Node(tag, parent, len(self.nodes), attributes.get("class") or "")
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        node.is_unseen = bool(parent.is_unseen or tag in _INVISIBLE_TAGS or is_hidden)
        if node.is_unseen:
            return node
        node.links = int(tag == "a" and "href" in attributes)
        node.in_link = parent.in_link or bool(node.links)
        in_article = bool(self._depths["article"] or self._depths["main"])
        is_page_header = tag == "header" and not in_article
        node.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or attributes.get("role") in _BOILERPLATE_ROLES
        )
        names = (
            node.classes
            if tag in HEADINGS
            else " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
        )
        in_code = self._depths["pre"] or self._depths["code"]
        node.is_suspect = (
            tag == "form" or not in_code and _has_boilerplate_name(names, in_article)
        )
        parent.children.append(node)
        self.nodes.append(node)
        return node

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCKS and self._depth(("p",)) > (
            self._depth(_INVISIBLE_TAGS) if self._open[-1].is_unseen else 0
        ):
            self._close(self._depth(("p",)))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._depth, _IMPLIED_END_TAGS[tag])
            self._close(close_depth if close_depth > scope_depth else 0)
        node = self._add(tag, dict(attrs))
        self._break_at(node)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._close(self._depth(HEADINGS if tag in HEADINGS else (tag,)))

    def handle_data(self, data: str) -> None:
        node = self._open[-1]
        if not node.is_unseen:
            self.blocks[-1].append((node, data))
            node.own_chars += len(data.strip())

    def parse_html_declaration(self, start: int) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. The base class may reject it."""
        if self.rawdata.startswith("<![", start):
            return self.parse_bogus_comment(start)
        return super().parse_html_declaration(start)


def _count(nodes: list[Node]) -> None:
    """Aggregate character, tag and link counts bottom-up."""
    for node in reversed(nodes):
        node.chars += node.own_chars
        node.link_chars += node.own_chars * node.in_link
        node.holds_title |= node.tag in ("h1", "main")
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.links += node.links
            parent.holds_title |= node.holds_title and not node.is_furniture


def _find_captioned_containers(
    body: Node, blocks: list[list[tuple[Node, str]]]
) -> Iterator[Node]:
    """Yield containers that start with a caption such as "3 comments" and do not contain the page title.

    Article text can also start with such a label, so a large container only matches if its caption is a heading.
    """
    previous = body
    for block in blocks:
        if not (text_nodes := [node for node, text in block if text.strip()]):
            continue
        caption = "".join(text for _, text in block).strip()
        if (
            len(caption) <= _MAX_CAPTION_CHARS
            and _BOILERPLATE_CAPTION.fullmatch(caption)
            and not text_nodes[0].in_link
        ):
            caption_node = next(node for node in text_nodes[0].path() if node.is_block)
            container = next(node for node in caption_node.path() if node.is_container)
            is_reliable = (
                caption_node.tag in HEADINGS
                or container.chars < (1 - _WRAPPER_TEXT_RATIO) * body.chars
            )
            if (
                container.tag in ("div", "section")
                and container.number > previous.number
                and is_reliable
                and not container.holds_title
            ):
                yield container
        previous = text_nodes[-1]


def _mark_boilerplate(nodes: list[Node], blocks: list[list[tuple[Node, str]]]) -> None:
    """Flag boilerplate nodes and propagate the flag to their descendants.

    A form tag or boilerplate-like name is ignored if the element wraps the page title and most of the page's text.
    """
    captioned = set(_find_captioned_containers(nodes[0], blocks))
    for node in nodes[1:]:
        wraps_page = (
            node.holds_title and node.chars > _WRAPPER_TEXT_RATIO * nodes[0].chars
        )
        node.is_furniture |= (
            node.parent.is_furniture
            or node in captioned
            or node.is_suspect
            and not wraps_page
        )


def parse(html: str) -> tuple[list[Node], list[list[tuple[Node, str]]]]:
    """Return the visible elements in document order (body first) and the text blocks as lists of (node, text)."""
    builder = _TreeBuilder()
    # The trailing space terminates a character reference at the end of the input. Anything still unparsed is an
    # incomplete tag or comment, which browsers do not render either.
    builder.feed(_NUMERIC_CHAR_REF.sub(r"&#\1", html.removeprefix("\ufeff")) + " ")
    _count(builder.nodes)
    _mark_boilerplate(builder.nodes, builder.blocks)
    return builder.nodes, builder.blocks
