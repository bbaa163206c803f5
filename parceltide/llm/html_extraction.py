"""Main-text extraction by equivalence-class template deduction (after Arasu and Garcia-Molina, 2003).

A token identifies an element's structural role, or a text block within that role. Tokens with the
same occurrence count on each page of a host form an equivalence class, and were most likely generated
by the same template fragment. Valid classes nest to form the template. Its variable parts are slots,
and the article is the template subtree that contains most of the slot text.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parceltide.llm.html_blocks import HEADINGS, Block, Element, Page
from parceltide.llm.text import slice_batches
from parceltide.operators.joins import lookup
from parceltide.session import durable

_BROADCAST_TOKENS = 500_000
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
# Share of its parent's slot text a container must exceed to be selected; lower if it has a title or article/main tag.
_MAIN_SHARE, _MARKED_SHARE = 0.5, 0.2
_MENU_LINK_DENSITY = 0.7
# Pages are treated as duplicates when their constant text exceeds this share of the host's average article length.
_DUPLICATE_CONTENT_RATIO = 0.75
_LONGS = pa.list_(pa.int64())
_TOKEN_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "tokens": _LONGS,
        "times": _LONGS,
        "chars": _LONGS,
    }
)
_TEXT_SENTINEL = -1


def _subtree_sums(
    page: Page, element_values: Iterator[tuple[Element, float]]
) -> dict[Element, float]:
    sums = dict.fromkeys(page.elements, 0)
    for element, value in element_values:
        sums[element] += value
    for element in page.elements[:0:-1]:
        sums[element.parent] += sums[element]
    return sums


def _count_non_link_chars(page: Page, blocks: list[Block]) -> dict[Element, int]:
    """Count the non-link characters that the given blocks contribute to each element's subtree."""
    return _subtree_sums(
        page, ((block.element, len(block.text) - block.linked) for block in blocks)
    )


def _get_content_blocks(page: Page) -> list[Block]:
    """Return the non-boilerplate blocks, keeping only the headings from headers.

    Boilerplate flags are ignored on a wrapper that contains an h1 or main element and most of the non-link text.
    """
    non_link_chars = _count_non_link_chars(page, page.blocks)
    landmark_counts = _subtree_sums(
        page,
        ((element, 1) for element in page.elements if element.tag in ("h1", "main")),
    )
    boilerplate, headers = set(), set()
    for element in page.elements:
        is_wrapper = (
            landmark_counts[element]
            and 2 * non_link_chars[element] > non_link_chars[page.elements[0]]
        )
        if element.parent in boilerplate or (element.furniture and not is_wrapper):
            boilerplate.add(element)
        elif element.parent in headers or (
            element.header and (element.tag == "header" or not is_wrapper)
        ):
            headers.add(element)
    return [
        block
        for block in page.blocks
        if block.element not in boilerplate
        and (block.element not in headers or block.element.tag in HEADINGS)
    ]


def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's tokens, occurrence counts and non-link character counts (``_TEXT_SENTINEL`` for text tokens)."""
    for batch in slice_batches(batches, "html"):
        tokens, frequencies, chars = [], [], []
        for html in batch["html"].to_pylist():
            page = Page(html)
            blocks = _get_content_blocks(page)
            counts = Counter(
                [element.role for element in page.elements]
                + [block.token for block in blocks]
            )
            chars_by_role = defaultdict(int)
            for element, char_count in _count_non_link_chars(page, blocks).items():
                chars_by_role[element.role] += char_count
            tokens.append(list(counts))
            frequencies.append(list(counts.values()))
            chars.append([chars_by_role.get(token, _TEXT_SENTINEL) for token in counts])
        yield pa.record_batch(
            [batch["host"], batch["page"], tokens, frequencies, chars],
            schema=_TOKEN_SCHEMA,
        )


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "cast(page_id AS long)",
        "cast(url AS string)",
        "coalesce(make_valid_utf8(cast(html AS string)), '') AS html",
        "nullif(lower(regexp_extract(url, '://([^/?#]*)', 1)), '') AS host",
    )


def deduce_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.5
) -> DataFrame:
    """Return one row per ``host`` with the ``tokens`` of its valid classes and their mean non-link ``chars``.

    Each occurrence vector is represented as the sum of its entries' hashes, which allows partial
    aggregation, so no task processes an entire host. A class is valid if it occurs on at least
    ``min_pages`` pages and on more than ``min_share`` of the host's pages, and includes an element
    token: text that merely recurs across articles does not share its vector with any element. This
    bounds a template's size at ``1 / min_share`` times the token count of the host's average page.
    """
    valid_pages = _with_host(pages).filter("host IS NOT NULL AND html <> ''")
    occurrences = (
        valid_pages.select("host", F.xxhash64("page_id", "url").alias("page"), "html")
        .mapInArrow(
            _page_tokens,
            "host string, page long, tokens array<long>, times array<long>, chars array<long>",
        )
        .selectExpr(
            "host",
            "page",
            "inline(arrays_zip(tokens, times, chars)) AS (token, times, chars)",
        )
    )
    vectors = occurrences.groupBy("host", "token").agg(
        F.sum(F.hash("page", "times")).alias("vector"),
        F.count("*").alias("pages"),
        F.avg("chars").alias("chars"),
    )
    frequent_tokens = durable(vectors.filter(F.col("pages") >= min_pages))
    host_page_counts = frequent_tokens.groupBy("host").agg(
        F.max("pages").alias("host_pages")
    )
    valid_classes = (
        lookup(frequent_tokens, host_page_counts, ["host"], "inner")
        .filter(F.col("pages") > min_share * F.col("host_pages"))
        .groupBy("host", "vector", "pages")
        .agg(
            F.collect_list(F.struct("token", "chars")).alias("members"),
            F.max("chars").alias("most"),
        )
        .filter(F.col("most") > _TEXT_SENTINEL)
    )
    templates = valid_classes.groupBy("host").agg(
        F.flatten(F.collect_list("members")).alias("members")
    )
    return templates.selectExpr(
        "host", "members.token AS tokens", "members.chars AS chars"
    )


def _match_template_elements(page: Page, template: dict[int, float]) -> set[Element]:
    """Return the root and the template elements connected to it only through other template elements."""
    matched = {page.elements[0]}
    for element in page.elements:
        if element.parent in matched and element.role in template:
            matched.add(element)
    return matched


def _find_article_element(
    page: Page, slots: list[Block], weights: dict[Element, float]
) -> Element:
    """Descend to the article, preferring a unique article/main subtree, then titled text, then majority weight.

    If no article/main subtree qualifies, stop at the first container with a title or paragraph as a direct child.
    """
    children = defaultdict(list)
    for element in page.elements:
        if element.tag in _CONTAINER_TAGS or "-" in element.tag:
            children[element.parent].append(element)
    semantic_weights = _subtree_sums(
        page,
        ((el, weights[el]) for el in page.elements if el.tag in ("article", "main")),
    )
    title_counts = _subtree_sums(
        page, ((block.element, 1) for block in slots if block.element.tag == "h1")
    )
    text_counts = _subtree_sums(
        page,
        ((block.element, 1) for block in slots if block.element.tag not in HEADINGS),
    )
    text_parents = {
        block.element.parent for block in slots if block.element.tag in ("p", "h1")
    }
    current = page.elements[0]
    while children[current] and current.tag != "article":
        significant = [
            child
            for child in children[current]
            if weights[child] > _MARKED_SHARE * weights[current]
        ]
        semantic = [
            child
            for child in children[current]
            if semantic_weights[child] and (title_counts[child] or child in significant)
        ]
        titled = [
            child
            for child in semantic or significant
            if title_counts[child] and text_counts[child]
        ]
        dominant = [
            child
            for child in significant
            if weights[child] > _MAIN_SHARE * weights[current]
        ]
        candidate_groups = (
            [semantic]
            if current.parent and current in text_parents
            else [semantic, titled, dominant]
        )
        unique_matches = [
            candidates[0] for candidates in candidate_groups if len(candidates) == 1
        ]
        if not unique_matches:
            break
        current = unique_matches[0]
    return current


def _is_duplicate_page(
    page: Page,
    template: dict[int, float],
    slot_chars: dict[Element, int],
    total: dict[Element, int],
) -> bool:
    """Return whether the page has no non-link slot text, or is mostly an article that barely varies across its host."""
    body = page.elements[0]
    return not slot_chars[body] or any(
        total[element] - slot_chars[element]
        > _DUPLICATE_CONTENT_RATIO * template[element.role]
        for element in page.elements
        if element.tag == "article"
        and element.role in template
        and total[element] > _MAIN_SHARE * total[body]
    )


def main_text(html: str, template: dict[int, float]) -> str:
    """Return the slot text of a page's article, excluding link menus, with blocks separated by blank lines."""
    page = Page(html)
    blocks, template_elements = _get_content_blocks(page), _match_template_elements(
        page, template
    )
    constant_mask = [
        block.element in template_elements and block.token in template
        for block in blocks
    ]
    slots = [
        block for block, is_constant in zip(blocks, constant_mask) if not is_constant
    ]
    slot_chars = _count_non_link_chars(page, slots)
    total_chars = _count_non_link_chars(page, blocks)
    if _is_duplicate_page(page, template, slot_chars, total_chars):
        # Template and article text are indistinguishable on duplicate pages, so ignore the template.
        slots, slot_chars, template_elements = blocks, total_chars, set()
    weights = dict(slot_chars)
    for element in template_elements:
        weights[element] += max(
            template.get(element.role, 0)
            - (total_chars[element] - slot_chars[element]),
            0,
        )
    article = _find_article_element(page, slots, weights)

    link_chars = _subtree_sums(
        page, ((block.element, block.linked) for block in blocks)
    )
    article_elements = {article}
    for element in page.elements:
        if element.parent in article_elements:
            is_menu = link_chars[element] > _MENU_LINK_DENSITY * (
                link_chars[element] + slot_chars[element]
            )
            is_page_header = element.header and article.parent is None
            if not (
                is_page_header
                or (is_menu and element.tag in ("div", "ol", "section", "ul"))
            ):
                article_elements.add(element)
    return "\n\n".join(
        block.text for block in slots if block.element in article_elements
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        rows = zip(*(batch[name].to_pylist() for name in ("html", "tokens", "chars")))
        texts = [
            main_text(html, dict(zip(tokens or (), chars or ())))
            for html, tokens, chars in rows
        ]
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted article ``text`` for each input row.

    ``templates`` is the output of :func:`deduce_templates`, computed from ``pages`` by default. If a
    page's host has too few pages for a template, or its URL has no host, the page is treated as a single
    slot and extracted using only its markup. Null or empty HTML yields empty text. Duplicate rows and
    null IDs are processed normally, extra columns are ignored, and empty input yields empty output.
    """
    templates = durable(deduce_templates(pages) if templates is None else templates)
    estimated_size = templates.selectExpr(
        "coalesce(sum(size(tokens) + length(host)), 0)"
    ).first()[0]
    templates = templates.hint(
        "broadcast" if estimated_size <= _BROADCAST_TOKENS else "shuffle_merge"
    )
    return lookup(_with_host(pages), templates, ["host"]).mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )
