"""Extract article text from a page outline, using the template subtrees that recur across its host."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from itertools import accumulate

from tillstream.llm.html_outline import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    PROSE_TAGS,
    Element,
    Outline,
)

# Minimum length for a block to count as a paragraph rather than a label, byline or date.
_MIN_PARAGRAPH_CHARS = 80
# Score multipliers for the text following a headline and, if there is no headline, for the page's first text.
_AFTER_HEADLINE, _AT_START = 8, 2
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post|story)[-_]*header", re.IGNORECASE)
# Labels that introduce adverts and reader comments, in English, French, German and Spanish.
_ADVERT_LABEL = re.compile(
    r"(?i)(?:advert(?:isement)?|sponsored(?: content)?|publicité|anzeige|publicidad):?"
)
_COMMENTS_LABEL = re.compile(
    r"(?i)(\d+ |readers?'? |leave a )?(?:comments?|repl(?:y|ies)|commentaires?|kommentare?|comentarios?)( \(\d+\))?:?"
)


def _count_covering_elements(page: Outline, elements: Iterable[Element]) -> list[int]:
    """Count how many of the given elements contain each block."""
    deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return list(accumulate(deltas))


def _make_range_sum(values: Iterable[int]) -> Callable[[Element], int]:
    """Return a function that sums the per-block ``values`` over an element's block range."""
    prefix_sums = [0, *accumulate(values)]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _contains(outer: Element, inner: Element) -> bool:
    return outer.first <= inner.first and inner.end <= outer.end


def _make_headline_counter(page: Outline) -> Callable[[Element], int]:
    return _make_range_sum(block.holder.tag == "h1" for block in page.blocks)


def _find_first_paragraph(weights: list[int], start: int) -> int:
    """Return the first index from ``start`` whose weight qualifies as a paragraph, or ``len(weights)`` if none does."""
    return next(
        (
            index
            for index in range(start, len(weights))
            if weights[index] >= _MIN_PARAGRAPH_CHARS
        ),
        len(weights),
    )


def _find_labelled_boilerplate(page: Outline) -> list[Element]:
    """Find small advert containers and comment sections by their labels, after the first paragraph.

    A comment section extends to the end of its container. A bare "Comments" heading followed by prose
    is ignored, since it may be a section of the article.
    """
    lengths = [len(block.text) for block in page.blocks]
    sections = []
    count_paragraphs = _make_range_sum(
        length >= _MIN_PARAGRAPH_CHARS for length in lengths
    )
    for index in range(_find_first_paragraph(lengths, 0), len(lengths) - 1):
        label = page.blocks[index]
        next_element = page.blocks[index + 1].holder
        container = (
            label.holder.parent if label.holder.tag in PROSE_TAGS else label.holder
        )
        if _ADVERT_LABEL.fullmatch(label.text):
            is_advert_container = (
                container.first == index and count_paragraphs(container) < 2
            )
            sections.append(
                container
                if is_advert_container
                else replace(container, first=index, end=index + 1)
            )
        elif label.holder.tag in HEADING_TAGS[1:] and (
            match := _COMMENTS_LABEL.fullmatch(label.text)
        ):
            if (
                any(match.groups())
                or next_element.tag not in PROSE_TAGS
                or next_element.parent is not container
            ):
                sections.append(replace(container, first=index))
    count_headlines = _make_headline_counter(page)
    return [section for section in sections if not count_headlines(section)]


def _find_boilerplate(page: Outline) -> list[Element]:
    """Find boilerplate from markup alone: menus by link density, other elements by label, tag, class or role.

    Layout containers are exempt regardless of their name: those that wrap the main element, the only article
    with a headline, or a headline and most of the text. So are an article's own header and a form that wraps
    the navigation and most of the text. A table cell with a single link counts as data, not as a menu.
    """
    count_chars = _make_range_sum(len(block.text) for block in page.blocks)
    count_link_chars = _make_range_sum(block.link_chars for block in page.blocks)
    count_links = _make_range_sum(block.links for block in page.blocks)
    count_headlines = _make_headline_counter(page)
    main_elements = [element for element in page.elements if element.role == "main"]
    titled_articles = [
        element
        for element in page.elements
        if "article" in (element.tag, element.role) and count_headlines(element)
    ]
    content_roots = [
        candidates[0]
        for candidates in (main_elements, titled_articles)
        if len(candidates) == 1
    ]
    content_depths = _count_covering_elements(page, main_elements + titled_articles)
    count_nav_blocks = _make_range_sum(
        _count_covering_elements(
            page, (element for element in page.elements if element.tag == "nav")
        )
    )

    def is_layout(element: Element) -> bool:
        is_container = element.tag in ("div", "form", "section", "article")
        if is_container and any(_contains(element, root) for root in content_roots):
            return True
        if element.tag == "header" or "header" in element.style.lower():
            return bool(
                count_headlines(element)
                and (
                    content_depths[element.first]
                    or _ARTICLE_HEADER.search(element.style)
                )
            )
        has_most_text = 2 * count_chars(element) > count_chars(page.elements[-1])
        return (
            is_container
            and has_most_text
            and bool(
                count_headlines(element)
                or element.tag == "form"
                and count_nav_blocks(element)
            )
        )

    def is_menu(element: Element) -> bool:
        is_candidate = (
            element.tag in ("ul", "ol", "div", "table")
            or element.tag == "td"
            and count_links(element) > 1
        )
        return is_candidate and count_link_chars(element) >= 0.8 * count_chars(element)

    return _find_labelled_boilerplate(page) + [
        element
        for element in page.elements
        if (
            not is_layout(element)
            if element.role == "furniture"
            else is_menu(element) and not count_headlines(element)
        )
    ]


def _sibling_group_key(box: Element) -> object:
    """Return a key that groups sibling containers with the same tag and class, such as an article's sections.

    Containers without a class are grouped only if they are ``section`` elements or contain a single block.
    """
    is_groupable = box.style or box.tag == "section" or box.end - box.first == 1
    return (box.parent, box.tag, box.style) if is_groupable else box


def _find_headline(page: Outline, weights: list[int]) -> list[Element]:
    """Return a list containing the first ``h1`` with non-zero weight, or an empty list if there is none."""
    sum_weights = _make_range_sum(weights)
    return [
        element
        for element in page.elements
        if element.tag == "h1" and sum_weights(element)
    ][:1]


def _infer_article(page: Outline, weights: list[int]) -> list[Element]:
    """Return the sibling group that directly contains the most weight, plus its headline and related prose.

    Comments can be much longer than an article but come after it, so the first paragraph's group is boosted.
    """
    containers = {}
    scores = Counter()
    sum_weights = _make_range_sum(weights)
    for element in reversed(page.elements):
        containers[element] = (
            containers[element.parent]
            if element.tag in PROSE_TAGS or element.tag in LIST_TAGS
            else element
        )
    group_keys = [_sibling_group_key(containers[block.holder]) for block in page.blocks]
    for group_key, weight in zip(group_keys, weights):
        scores[group_key] += weight
    headline = _find_headline(page, weights)
    start = headline[0].end if headline else 0
    if (first_paragraph := _find_first_paragraph(weights, start)) < len(weights):
        scores[group_keys[first_paragraph]] *= (
            _AFTER_HEADLINE if headline else _AT_START
        )

    best_key = max(scores, key=scores.get)
    selected = [
        element
        for element in page.elements
        if containers[element] is element
        and _sibling_group_key(element) == best_key
        and sum_weights(element)
    ]

    def belongs_to_article(prose: Element) -> bool:
        if prose.first < selected[0].first:
            return (
                bool(headline)
                and prose.first >= start
                and sum_weights(prose) >= _MIN_PARAGRAPH_CHARS
            )
        return prose.parent is selected[0].parent and prose.first < selected[-1].first

    return (
        selected
        + headline
        + [
            element
            for element in page.elements
            if containers[element] is not element and belongs_to_article(element)
        ]
    )


def _find_marked_article(
    page: Outline, weights: list[int], boilerplate_depths: list[int]
) -> list[Element]:
    """Find the element marked up as the article, plus the preceding headline if it has no heading of its own.

    Comments and teasers use the same markup, so a candidate without a headline must contain at least a third
    of the text, or be the only candidate and not follow much longer text introduced by a headline.
    """
    sum_weights = _make_range_sum(weights)
    count_content_blocks = _make_range_sum(not depth for depth in boilerplate_depths)
    candidates = [
        element
        for element in page.elements
        if element.role == "article" and count_content_blocks(element)
    ]
    if not candidates:
        return []
    titled_articles = list(filter(_make_headline_counter(page), candidates))
    best = max(
        titled_articles or candidates,
        key=lambda element: (sum_weights(element), element.end - element.first),
    )
    if titled_articles:
        return [best]
    headline = [
        element
        for element in _find_headline(page, weights)
        if element.end <= best.first
    ]
    follows_main_text = any(
        sum(weights[element.end : best.first]) > 3 * sum_weights(best)
        for element in headline
    )
    if 3 * sum_weights(best) < sum(weights) and (
        len(candidates) > 1 or follows_main_text
    ):
        return []
    return (
        [best]
        if page.blocks[best.first].holder.tag in HEADING_TAGS
        else [best, *headline]
    )


def _find_article_parts(
    page: Outline, weights: list[int], boilerplate_depths: list[int]
) -> list[Element]:
    """Find the article's elements from explicit markup, falling back to inferring them from the main content."""
    if marked_parts := _find_marked_article(page, weights, boilerplate_depths):
        return marked_parts
    sum_weights = _make_range_sum(weights)
    if main_elements := [
        element
        for element in page.elements
        if element.role == "main" and sum_weights(element)
    ]:
        weights = [
            weight if depth else 0
            for weight, depth in zip(
                weights, _count_covering_elements(page, main_elements)
            )
        ]
    return _infer_article(page, weights) if any(weights) else []


def _find_template_sections(
    page: Outline, template_depths: list[int], article_weights: list[int]
) -> list[Element]:
    """Find sections, such as comments, that follow article text, start with a template heading and match no sibling."""
    prefix_sums = [0, *accumulate(article_weights)]
    containers = [
        element for element in page.elements if element.tag in ("div", "section")
    ]
    group_sizes = Counter(map(_sibling_group_key, containers))
    return [
        container
        for container in containers
        if template_depths[container.first]
        and page.blocks[container.first].holder.tag in HEADING_TAGS[1:]
        and group_sizes[_sibling_group_key(container)] == 1
        and prefix_sums[container.first] >= 2 * _MIN_PARAGRAPH_CHARS
    ]


def _find_nested_articles(
    page: Outline, article_parts: list[Element], article_weights: list[int]
) -> list[Element]:
    """Find ``article`` elements after the main article's first paragraph. HTML marks up comments as nested articles."""
    if not article_parts or article_parts[0].role != "article":
        return []
    first_paragraph = _find_first_paragraph(article_weights, article_parts[0].first)
    return [
        element
        for element in page.elements
        if element.tag == "article" and element.first > first_paragraph
    ]


def _find_shared_articles(
    page: Outline, template: Mapping[int, bool], weights: list[int]
) -> list[Element]:
    """Find elements with a headline and paragraphs that recur on some other pages, if this page has no unique title."""
    if any(
        weight and block.holder.tag in HEADING_TAGS[:2]
        for block, weight in zip(page.blocks, weights)
    ):
        return []
    count_headlines = _make_headline_counter(page)
    count_paragraphs = _make_range_sum(
        len(block.text) >= _MIN_PARAGRAPH_CHARS for block in page.blocks
    )
    shared_elements = [
        element
        for element in page.elements
        if element.digest in template and not template[element.digest]
    ]
    return [
        element
        for element in shared_elements
        if count_headlines(element) and count_paragraphs(element) > 1
    ]


def extract_non_boilerplate_text(page: Outline) -> str:
    """Return the text left after markup-based boilerplate removal. Pages with identical results are duplicates."""
    return " ".join(
        block.text
        for block, depth in zip(
            page.blocks, _count_covering_elements(page, _find_boilerplate(page))
        )
        if not depth
    )


def extract_article_text(
    page: Outline, template: Mapping[int, bool]
) -> tuple[str, int]:
    """Return the article's text blocks joined by spaces, and the number of template subtrees removed.

    ``template`` maps each recurring subtree's digest to whether it appears on nearly all of the host's pages.
    The article is located using the text that remains after removing those subtrees and the boilerplate.
    Article content can recur too, so a recurring subtree inside the article is restored if it is styled like
    the article's text and is not on nearly all pages. Articles republished on several pages are also preserved.
    """
    template_elements = [
        element for element in page.elements if element.digest in template
    ]
    boilerplate = _find_boilerplate(page)
    boilerplate_depths = _count_covering_elements(page, boilerplate)
    template_depths = _count_covering_elements(page, template_elements)
    base_weights = [
        0 if depth else len(block.text) - block.link_chars
        for block, depth in zip(page.blocks, boilerplate_depths)
    ]
    weights = [
        0 if depth else weight for weight, depth in zip(base_weights, template_depths)
    ]
    if shared_articles := _find_shared_articles(page, template, weights):
        weights = [
            base_weight if depth else weight
            for base_weight, weight, depth in zip(
                base_weights, weights, _count_covering_elements(page, shared_articles)
            )
        ]
    article_parts = _find_article_parts(page, weights, boilerplate_depths)
    article_depths = _count_covering_elements(page, article_parts)
    count_article_blocks = _make_range_sum(map(bool, article_depths))
    content_styles = {
        (block.holder.tag, block.holder.style)
        for block, weight in zip(page.blocks, weights)
        if weight
    }

    def is_article_content(element: Element) -> bool:
        if template[element.digest] or not count_article_blocks(element):
            return False
        return (
            _contains(element, article_parts[0])
            or element.tag not in CONTAINER_TAGS
            or (element.tag, element.style) in content_styles
        )

    removed_subtrees = [
        element for element in template_elements if not is_article_content(element)
    ]
    article_weights = [
        weight * bool(depth) for weight, depth in zip(weights, article_depths)
    ]
    excluded_sections = _find_template_sections(
        page, template_depths, article_weights
    ) + _find_nested_articles(page, article_parts, article_weights)
    excluded_depths = _count_covering_elements(
        page, removed_subtrees + excluded_sections + boilerplate
    )
    article_texts = (
        block.text
        for index, block in enumerate(page.blocks)
        if article_depths[index] and not excluded_depths[index]
    )
    return " ".join(article_texts), len(removed_subtrees)
