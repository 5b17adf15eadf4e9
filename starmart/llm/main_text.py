"""Extract the main article from a web page by scoring its DOM tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors
with decreasing weights. A container's score is discounted by its link density. The article is the
highest-scoring container, together with any siblings that continue it.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.llm.frames import id_column, map_text_batches, text_column
from starmart.llm.page_tree import HEADING_TAGS, TextBlock, Element, PageTree

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
COMMENT_WORDS = frozenset(
    "comentario comentarios comment commentaire commentaires commenti commentlist comments"
    " discussion disqus kommentar kommentare replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb"
    " breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer foot"
    " footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo recommended related search share sharing side sidebar signup"
    " social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Tags and keywords that indicate the main content.
CONTENT_TAGS = frozenset(("article", "main"))
CONTENT_WORDS = frozenset("article content entry hentry main post story".split())

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_FACTOR = 2
LEAD_PARAGRAPH_FACTOR = 3
HEADED_ARTICLE_SCORE = 25
THREAD_FACTOR = 0.05
THREAD_MIN_POSTS = 3
BYLINE_MAX_CHARS = 50
SIBLING_MIN_SCORE = 10
SIBLING_MIN_SCORE_RATIO = 0.2
PROSE_MIN_CHARS = 80
PROSE_MAX_LINK_DENSITY = 0.25
MENU_MIN_LINK_DENSITY = 2 / 3

_MENU_TAGS = frozenset("div dl ol section table ul".split())
_TEXT_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol pre table ul".split())
_COMMENTS_TITLE = re.compile(
    r"((\d+ |readers?'? )?(comments|comentarios|commentaires|commenti|kommentare)"
    r"|\d+ (comment|replies|responses)|leave a (comment|reply))[\W\d]*",
    re.IGNORECASE,
)
# Class names such as tag-social, which describe an element's topic or state rather than its role.
_MODIFIER_NAME = re.compile(
    "(category|has|no|tag|with)[-_].*|.*[-_](closed|enabled|open)"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Fragments of generated class names, such as x7ad3, which may contain keywords by chance.
_GENERATED_NAME = re.compile(r"(?<![^\W_])[^\W\d_]*+\d++[^\W_]++")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id`` and ``url``, with the article ``text`` from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. The text is empty for null, empty or boilerplate-only pages.
    Ties between containers go to the first. Ids and URLs are passed through unchanged, including
    nulls and duplicates. No shuffle is required.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = [main_text(html) for html in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    html_df = pages.select(
        id_column("page_id"), col("url").cast("string"), text_column("html")
    )
    return map_text_batches(
        html_df, extract_batch, "page_id long, url string, text string", column="html"
    )


def main_text(html: str) -> str:
    page = PageTree(html)
    comments = [*_find_comment_sections(page), *_find_nested_articles(page)]
    boilerplate = _self_and_descendants(page, [*_find_boilerplate(page), *comments])
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    scored_page = _ScoredPage(page, blocks)
    content = _self_and_descendants(page, scored_page.article())
    content -= _self_and_descendants(
        page, (element for element in content if scored_page.is_menu(element, content))
    )
    return "\n".join(block.text for block in blocks if block.element in content)


class _ScoredPage:
    def __init__(self, page: PageTree, blocks: list[TextBlock]):
        self._elements = page.elements
        self._chars = _sum_by_subtree(page, blocks, lambda block: len(block.text))
        self._link_chars = _sum_by_subtree(page, blocks, lambda block: block.link_chars)
        self._paragraphs = _sum_by_subtree(page, blocks, _is_prose)
        self._headlines = _sum_by_subtree(page, blocks, _is_headline)
        headline_parents = {
            self._outermost_wrapper(b.element).parent
            for b in filter(_is_headline, blocks)
        }
        lead_containers = (
            set(
                _find_lead_containers(
                    blocks, _self_and_descendants(page, headline_parents - {None})
                )
            )
            or headline_parents
        )
        thread_elements = _self_and_descendants(
            page, _find_thread_posts(blocks, self._headlines)
        )

        self._points = Counter()
        for block in blocks:
            block_score = _points(block) * (
                THREAD_FACTOR if block.element in thread_elements else 1
            )
            for weight, ancestor in zip(
                ANCESTOR_WEIGHTS, _self_and_ancestors(_get_container(block))
            ):
                self._points[ancestor] += weight * block_score

        self._scores = Counter()
        for element, score in self._points.items():
            score *= CONTENT_FACTOR if _is_marked_as_content(element) else 1
            score *= LEAD_PARAGRAPH_FACTOR if element in lead_containers else 1
            if element in headline_parents and element.tag in CONTENT_TAGS:
                score += HEADED_ARTICLE_SCORE
            self._scores[element] = score * (1 - self._link_density(element))

    def article(self) -> list[Element]:
        """Return the highest-scoring container, its related siblings and its headline."""
        best = max(self._elements, key=self._scores.__getitem__)
        if not self._scores[best]:
            return []
        enclosing_article = next(
            (
                ancestor
                for ancestor in _self_and_ancestors(best)
                if ancestor.tag == "article"
            ),
            None,
        )
        wrapper = self._outermost_wrapper(enclosing_article or best)
        if wrapper.parent is None:
            return [wrapper]
        if enclosing_article or best.tag in CONTENT_TAGS:
            return [wrapper, *self._headline_before(wrapper)]
        parts = [
            wrapper,
            *self._headline_before(wrapper),
            *self._continuing_siblings(wrapper, best),
        ]
        return [*parts, *self._text_among(set(parts), wrapper.parent)]

    def is_menu(self, element: Element, content: set[Element]) -> bool:
        """Return whether a container inside the article is a list of links."""
        return (
            element.tag in _MENU_TAGS
            and element.parent in content
            and not (self._paragraphs[element] or self._headlines[element])
            and self._link_density(element) >= MENU_MIN_LINK_DENSITY
        )

    def _continuing_siblings(
        self, wrapper: Element, best: Element
    ) -> Iterator[Element]:
        """Yield siblings that are paragraphs, share the wrapper's tag and names, or score well.

        Earlier siblings are skipped if the wrapper contains a headline. After a sibling subheading,
        the score threshold is relaxed to exclude the best container's bonuses.
        """
        base_threshold = max(
            SIBLING_MIN_SCORE, SIBLING_MIN_SCORE_RATIO * self._scores[best]
        )
        if not self._paragraphs[best]:
            base_threshold = min(base_threshold, self._points[best])
        signature = (
            (wrapper.tag, wrapper.names)
            if wrapper.names or wrapper.tag == "section"
            else None
        )
        start = self._elements.index(wrapper) if self._headlines[wrapper] else 0
        subheading_threshold = max(
            SIBLING_MIN_SCORE, SIBLING_MIN_SCORE_RATIO * self._points[best]
        )
        threshold = base_threshold
        for candidate in self._elements[start:]:
            if (
                candidate.parent is wrapper.parent
                and self._link_density(candidate) <= PROSE_MAX_LINK_DENSITY
            ):
                is_similar = (
                    candidate.tag == "p"
                    or (candidate.tag, candidate.names) == signature
                )
                if is_similar or self._points[candidate] >= threshold:
                    yield candidate
                if candidate.tag in HEADING_TAGS and not self._headlines[candidate]:
                    threshold = min(base_threshold, subheading_threshold)
                elif candidate.tag not in _TEXT_TAGS:
                    threshold = base_threshold

    def _text_among(self, parts: set[Element], parent: Element) -> list[Element]:
        """Return headings, lists and quotes between the article's parts, plus a leading heading."""
        siblings = [e for e in self._elements if e.parent is parent and self._chars[e]]
        part_indices = [
            index for index, sibling in enumerate(siblings) if sibling in parts
        ]
        first, last = part_indices[0], part_indices[-1]
        has_headline = any(self._headlines[part] for part in parts)
        if first and not has_headline and siblings[first - 1].tag in HEADING_TAGS:
            first -= 1
        return [
            sibling
            for sibling in siblings[first:last]
            if sibling.tag in _TEXT_TAGS
            and self._link_density(sibling) < MENU_MIN_LINK_DENSITY
        ]

    def _headline_before(self, wrapper: Element) -> list[Element]:
        """Return the last preceding headline under the same parent, if ``wrapper`` has none."""
        if self._headlines[wrapper]:
            return []
        preceding = self._elements[
            self._elements.index(wrapper.parent) : self._elements.index(wrapper)
        ]
        return [e for e in preceding if e.tag == "h1" and not self._link_chars[e]][-1:]

    def _outermost_wrapper(self, element: Element) -> Element:
        """Return the outermost element that contains only this element's text."""
        while element.parent and self._chars[element.parent] == self._chars[element]:
            element = element.parent
        return element

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)


def _find_lead_containers(
    blocks: list[TextBlock], headline_scope: set[Element]
) -> Iterator[Element]:
    """Yield the container of each headline's first prose block, which likely holds its article."""
    expecting_lead = False
    for block in blocks:
        if _is_headline(block):
            expecting_lead = True
        elif expecting_lead and _is_prose(block) and block.element in headline_scope:
            expecting_lead = False
            yield _get_container(block)


def _find_thread_posts(
    blocks: list[TextBlock], headline_counts: dict[Element, int]
) -> Iterator[Element]:
    """Yield thread posts: several similar sibling containers that each start with a byline."""
    seen, sibling_groups = set(), defaultdict(dict)
    for block in blocks:
        is_byline = (
            len(block.text) <= BYLINE_MAX_CHARS
            and block.element.tag not in HEADING_TAGS
        )
        for element in _mark_opened_elements(block, seen):
            if not element.is_leaf:
                group_key = (element.parent, element.tag, element.names[:1])
                sibling_groups[group_key][element] = (
                    is_byline and not headline_counts[element]
                )
    for post_flags in sibling_groups.values():
        if len(post_flags) >= THREAD_MIN_POSTS and all(post_flags.values()):
            yield from post_flags


def _get_container(block: TextBlock) -> Element:
    """Return the element that contains ``block`` as a paragraph."""
    return (block.element.is_leaf and block.element.parent) or block.element


def _is_headline(block: TextBlock) -> bool:
    return block.element.tag == "h1"


def _is_prose(block: TextBlock) -> bool:
    return len(block.text) - block.link_chars >= PROSE_MIN_CHARS


def _points(block: TextBlock) -> float:
    length = len(block.text)
    commas = sum(map(block.text.count, ",，、،"))
    return (min(length / 25, 1) + min(length / 100, 3) + commas) * (
        1 - block.link_chars / length
    )


def _find_boilerplate(page: PageTree) -> Iterator[Element]:
    """Yield elements whose tag or name marks them as menus, adverts, comments or other boilerplate.

    An article's own header is not flagged, nor is a misleadingly named wrapper around the article.
    """
    non_link_chars = _sum_by_subtree(
        page, page.blocks, lambda block: len(block.text) - block.link_chars
    )
    content = _self_and_descendants(page, filter(_is_marked_as_content, page.elements))
    headline_counts = _sum_by_subtree(page, page.blocks, _is_headline)
    content_block_counts = _sum_by_subtree(
        page, page.blocks, lambda block: block.element in content
    )

    def wraps_article(element: Element) -> bool:
        wraps_content = content_block_counts[element] > 0 and element not in content
        signals = (
            headline_counts[element] > 0,
            wraps_content or _is_marked_as_content(element),
            element.tag in ("div", "form")
            and 2 * non_link_chars[element] > non_link_chars[page.elements[0]],
        )
        return element.tag == "body" or sum(signals) >= 2

    for element in page.elements:
        words = {word for name in element.names for word in _split_name(name)}
        markers = words & BOILERPLATE_WORDS | {element.tag} & BOILERPLATE_TAGS
        is_article_header = markers == {"header"} and (
            element.parent in content or words & CONTENT_WORDS
        )
        is_thread = (
            markers & COMMENT_WORDS
            and element.tag != "body"
            and not headline_counts[element]
        )
        if is_thread or (
            markers and not is_article_header and not wraps_article(element)
        ):
            yield element


def _find_comment_sections(page: PageTree) -> Iterator[Element]:
    """Yield sections introduced by a title such as "3 comments", unless it starts the page.

    A section is the container that starts with the title. Otherwise, if the title is a heading, the
    section extends to the next sibling heading of the same or a higher level.
    """
    seen, titles = set(), set()
    for index, block in enumerate(page.blocks):
        is_title = (
            index and not _is_headline(block) and _COMMENTS_TITLE.fullmatch(block.text)
        )
        if is_title and _get_container(block) not in seen:
            yield _get_container(block)
        elif is_title:
            titles.add(block.element)
        _mark_opened_elements(block, seen)

    section_levels = {}
    for element in page.elements:
        if element.tag in HEADING_TAGS and element.tag <= (
            section_levels.get(element.parent) or "h6"
        ):
            section_levels[element.parent] = element.tag if element in titles else None
        if section_levels.get(element.parent):
            yield element


def _find_nested_articles(page: PageTree) -> Iterator[Element]:
    """Yield articles that follow prose inside another article, the HTML convention for comments."""
    nearest_article = {None: None}
    for element in page.elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    articles_with_prose = set()
    for block in page.blocks:
        if article := nearest_article[block.element]:
            if nearest_article[article.parent] in articles_with_prose:
                yield article
            elif _is_prose(block):
                articles_with_prose.add(article)


def _mark_opened_elements(block: TextBlock, seen: set[Element]) -> list[Element]:
    """Return the elements that start with ``block`` and add them to ``seen``."""
    opened = list(
        takewhile(
            lambda element: element not in seen, _self_and_ancestors(block.element)
        )
    )
    seen.update(opened)
    return opened


def _is_marked_as_content(element: Element) -> bool:
    word_sets = (_split_name(name) for name in element.names if element.tag != "body")
    return element.tag in CONTENT_TAGS or any(
        words & CONTENT_WORDS and not words & BOILERPLATE_WORDS for words in word_sets
    )


def _split_name(name: str) -> set[str]:
    if _MODIFIER_NAME.fullmatch(name):
        return set()
    return {word.lower() for word in _NAME_WORD.findall(_GENERATED_NAME.sub("", name))}


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _self_and_descendants(page: PageTree, roots: Iterable[Element]) -> set[Element]:
    """Return ``roots`` and all of their descendants."""
    subtree_elements = set(roots)
    for element in page.elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _sum_by_subtree(
    page: PageTree, blocks: Iterable[TextBlock], metric: Callable[[TextBlock], int]
) -> dict[Element, int]:
    """Sum ``metric`` over the blocks in each element's subtree."""
    totals = dict.fromkeys(page.elements, 0)
    for block in blocks:
        totals[block.element] += metric(block)
    for element in reversed(page.elements[1:]):
        totals[element.parent] += totals[element]
    return totals
