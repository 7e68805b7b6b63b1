"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and little link text. A density is computed for every node, and the subtree with
the highest sum of child densities is selected as the main text. The minimum density on the path from that subtree to
the body is the threshold that other subtrees must reach to also count as content.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.html_tree import HEADINGS, Node, parse
from marketlens.llm.rows import column
from marketlens.llm.workers import to_utf8_bytes, prepare_workers

# A sibling subtree counts as content only if its density and density sum reach this fraction of the best subtree's.
_MIN_SIBLING_DENSITY_RATIO = 0.25

# A block within the content is a menu if it has multiple links that make up at least this fraction of its text.
_MENU_RATIO = 0.8

_DECLARED_CHARSET = re.compile(
    rb"""<meta\s[^<>]*?charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE
)

# Charset labels that browsers treat as aliases of Windows-1252.
_WINDOWS_1252_ALIASES = ("ascii", "iso-8859-1", "latin1", "us-ascii")


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted up when there is little link text and down when there is a lot."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars * link_chars / max(chars - link_chars, 1)
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / min(max(links, 1), tags), base)
    )


def _measure(nodes: list[Node]) -> None:
    """Set each node's ``density``, ``density_sum`` and ``best`` (the node with the highest sum in its subtree).

    Boilerplate contributes to its ancestors' counts, as it does on the rendered page, but has no density of its own.
    """
    body = nodes[0]
    page_link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    for node in reversed(nodes):
        if node.is_furniture:
            continue
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.links, page_link_ratio
        )
        own_density = composite_density(
            node.own_chars, 0, node.own_chars * node.in_link, 0, page_link_ratio
        )
        node.density_sum = own_density + sum(child.density for child in node.children)
        candidates = (child.best for child in node.children if child.density)
        node.best = max(
            [*candidates, node], key=lambda candidate: candidate.density_sum
        )


def _nearest_container(node: Node) -> Node:
    """Return the closest container at or above the node, since one long paragraph alone is not an article."""
    return next(ancestor for ancestor in node.path() if ancestor.is_container)


def _has_comparable_density(sibling: Node, best: Node) -> bool:
    return (
        sibling.density >= _MIN_SIBLING_DENSITY_RATIO * best.density
        and sibling.best.density_sum
        >= _MIN_SIBLING_DENSITY_RATIO * best.best.density_sum
    )


def _is_prose(node: Node) -> bool:
    return all(child.is_paragraph for child in node.children)


def _is_continuation(sibling: Node, node: Node) -> bool:
    """Return whether the page structure marks a sibling as the title or another part of the node's text."""
    if (
        sibling.number < node.number
        and (sibling.tag in HEADINGS or sibling.holds_title)
        or sibling.is_like(node)
    ):
        return True
    return node.parent.tag != "body" and (
        sibling.is_paragraph or node.parent.holds_title and _is_prose(sibling)
    )


def _find_sibling_content(best: Node, threshold: float) -> Iterator[Node]:
    """Yield content from the siblings of each node on the path from the best subtree to the body.

    The search stops at the first node that contains the title. At that level, only later siblings made up of
    multiple paragraphs qualify.
    """
    for ancestor in list(best.path())[:-1]:
        for sibling in ancestor.parent.children:
            if sibling is ancestor or sibling.is_furniture:
                continue
            is_dense = sibling.density >= threshold
            is_candidate = is_dense and _has_comparable_density(sibling, best)
            if ancestor.holds_title:
                if (
                    is_candidate
                    and sibling.number > ancestor.number
                    and len(sibling.children) > 1
                    and _is_prose(sibling)
                ):
                    yield sibling
            elif _is_continuation(sibling, ancestor) and (
                is_dense or sibling.is_paragraph or not sibling.links
            ):
                yield sibling
            elif is_candidate:
                yield max(
                    sibling,
                    _nearest_container(sibling.best),
                    key=lambda node: node.number,
                )
        if ancestor.holds_title:
            return


def _find_search_root(nodes: list[Node]) -> Node:
    """Return the subtree to search for the highest density sum, defaulting to the body.

    The search is narrowed if exactly one article contains the title, if an untitled page has exactly one article, or
    if the text around a single title has a density sum comparable to the best on the page.
    """
    body = nodes[0]
    titles = [node for node in nodes if node.tag == "h1" and node.density]
    articles = [
        node
        for node in nodes
        if node.tag == "article" and node.density and (node.holds_title or not titles)
    ]
    if len(articles) == 1:
        return articles[0]
    title_ancestors = (
        (node for node in titles[0].path() if node.chars > 3 * titles[0].chars)
        if len(titles) == 1
        else ()
    )
    return next(
        (
            node
            for node in title_ancestors
            if node.best.density_sum
            >= _MIN_SIBLING_DENSITY_RATIO * body.best.density_sum
        ),
        body,
    )


def _find_content_nodes(nodes: list[Node]) -> tuple[list[Node], float]:
    """Return the subtrees that contain the main text and the density threshold used to select them."""
    best = _nearest_container(_find_search_root(nodes).best)
    threshold = min(node.density for node in best.path())
    if articles := [node for node in best.path() if node.tag == "article"]:
        return [
            articles[-1],
            *(
                node
                for node in _find_sibling_content(articles[-1], threshold)
                if node.tag in HEADINGS
            ),
        ], threshold
    return [best, *_find_sibling_content(best, threshold)], threshold


def html_to_main_text(html: str) -> str:
    """Return a page's main text blocks in document order, separated by blank lines, with whitespace collapsed."""
    nodes, blocks = parse(html)
    _measure(nodes)
    content, threshold = _find_content_nodes(nodes)
    selected = set(content)
    for node in nodes[1:]:
        is_menu = (
            node.is_block
            and node.links > 1
            and node.link_chars >= _MENU_RATIO * node.chars
        )
        if node.is_furniture or is_menu and node.density <= threshold:
            selected.discard(node)
        elif node.parent in selected:
            selected.add(node)
    texts = (
        " ".join("".join(text for node, text in block if node in selected).split())
        for block in blocks
    )
    return "\n\n".join(filter(None, texts))


def decoded(page: bytes) -> str:
    """Decode a page as UTF-8 if valid, otherwise according to its byte order mark or declared charset."""
    with suppress(UnicodeError):
        return page.decode(
            "utf-16" if page.startswith((b"\xff\xfe", b"\xfe\xff")) else "utf-8"
        )
    if charset_match := _DECLARED_CHARSET.search(page):
        charset = charset_match[1].decode().lower()
        with suppress(LookupError, UnicodeError):
            # A valid charset must decode its own declaration as ASCII does and produce only UTF-8-encodable text.
            if charset_match[1].decode(charset).lower() == charset:
                return (
                    page.decode(
                        "cp1252" if charset in _WINDOWS_1252_ALIASES else charset,
                        "replace",
                    )
                    .encode()
                    .decode()
                )
    return page.decode(errors="replace")


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add a column of main text, excluding menus, headers, footers, sidebars, notices, ads, forms and comments.

    Rows are processed independently without a shuffle, so ids, other columns and duplicate rows have no effect. Null
    or empty HTML, or a page with only boilerplate, produces an empty string. Malformed markup of any length or depth
    is repaired much as a browser would. Ties in density sum go to the first subtree on the page. The HTML may be a
    string or raw crawled bytes; bytes that are invalid in the page's charset are replaced with U+FFFD.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                html_to_main_text(decoded(html))
                for html in to_utf8_bytes(htmls).to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn(text_column, extract_text(column(html_column)))
