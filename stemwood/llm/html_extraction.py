"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with decreasing weights. A container's score is discounted by its link density. The top-scoring
container is kept, along with any siblings that appear to continue the article.

An element whose tag or name suggests boilerplate is flagged as ``suspect``. Its score does not
propagate, and scores inside it are penalized, but it can still contain the top candidate. Flagged
elements are removed only after that candidate is chosen, and its ancestors are never removed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from stemwood.llm.documents import map_texts
from stemwood.llm.html_blocks import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    MIN_PROSE_CHARS,
    Block,
    Element,
    Page,
)

# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Boilerplate words that are unambiguous even as substrings, as in "commentlist".
_BOILERPLATE_SUBSTRING = re.compile(
    "breadcrumbs?|comment(?!a)s?|cookies?|footer|navbar|newsletter|sidebar"
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset("body content main text".split())
# Page layout vocabulary. A name containing any other word may describe a topic instead.
_LAYOUT_WORDS = (
    _CONTENT_WORDS
    | _BOILERPLATE_WORDS
    | frozenset(
        """area articles bar block bottom box button buttons container form inline inner item items left
    link links list message module outer page panel posts reader right section signup site slot
    stories thread title tools top unit user wrap wrapper""".split()
    )
)
_WRAPPER_TAGS = frozenset("article center div form section table td tr".split())
_ARTICLE_TAGS = frozenset(["article", "main"])
_TITLE_TAGS = frozenset(["header", "hgroup"])
_TAG_SCORES = dict(article=25, main=10, div=5, form=5, section=5, td=3, blockquote=3)
_CONTENT_BONUS = 25
_HEADLINE_BONUS = 10
# Fraction of a paragraph's score added to its parent, its grandparent and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SIBLING_SCORE_RATIO = 0.2
_MIN_THREAD_COMMENTS = 3
# Scores inside boilerplate keep their order but stay below that of a plain two-paragraph container.
_BOILERPLATE_SCORE_CAP = 12
_BOILERPLATE_HALF_SATURATION = 8

_NAME_WORD = re.compile(
    r"\b(?:has|no|with|without|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
# Matches the heading of a comments or related-articles section.
_ASIDE_HEADING = re.compile(
    r"[\W\d]*(?:(?:readers?'? )?comments?|comentarios|commentaires|kommentare"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    r"\W*(?:advertisement|anzeige|publicidad|publicité)\W*", re.IGNORECASE
)


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed. Null pages, empty
    pages and pages without an article produce an empty string. Malformed or truncated markup is
    parsed on a best-effort basis, with no length or depth limit. Score ties go to the earliest
    container. All rows are preserved, and an existing ``text`` column is overwritten.
    """

    def extract(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            yield pa.array(
                [extract_page_text(page) for page in chunk.to_pylist()], pa.string()
            )

    return pages.withColumn("text", map_texts(extract, "string", column))


def extract_page_text(markup: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(markup)
    _flag_boilerplate(page)
    blocks = list(_iter_content_blocks(page))
    if not (scores := _score_containers(page.elements, blocks)):
        return ""
    top_candidate = max(scores, key=scores.get)
    root = _find_article_root(top_candidate)
    top_lineage = set(top_candidate.lineage())
    selected = set()
    for element in page.elements:
        if element in top_lineage:
            is_content = element is root or element.parent in selected
        elif element.parent is root.parent:
            is_content = not element.suspect and _is_article_continuation(element, root)
        else:
            is_content = (
                element.parent in selected
                and not element.suspect
                and not _is_link_list(element)
            )
        if is_content:
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.element in selected)


def _tokenize_class_names(names: str) -> list[frozenset[str]]:
    """Split each class name into words, such as "ad" and "slot" for ``adSlot``."""
    normalized = (" ".join(_NAME_WORD.findall(name)).lower() for name in names.split())
    return [
        frozenset(_BOILERPLATE_SUBSTRING.sub(r" \g<0> ", words).split())
        for words in normalized
    ]


def _is_boilerplate_name(words: frozenset[str]) -> bool:
    """Check for a boilerplate word and no topic words, ignoring short tokens such as ``js-``."""
    return bool(words & _BOILERPLATE_WORDS) and all(
        len(word) < 3 for word in words - _LAYOUT_WORDS
    )


class _ElementTotals:
    """Prefix sums of block statistics for per-element totals, including boilerplate blocks."""

    def __init__(self, blocks: list[Block]):
        counts = (
            (len(b.text) - b.n_linked_chars, b.n_linked_chars, b.is_prose)
            for b in blocks
        )
        self._sums = [list(accumulate(column)) for column in zip((0, 0, 0), *counts)]

    def reads_like_an_article(self, element: Element, has_heading: bool) -> bool:
        """Check for low link density and, in a ``div``, a heading with prose or only prose."""
        unlinked, linked, n_prose = (
            sums[element.end] - sums[element.start] for sums in self._sums
        )
        min_prose_blocks = 1 if has_heading else max(element.end - element.start, 2)
        return unlinked > 3 * linked and (
            element.tag != "div" or n_prose >= min_prose_blocks
        )

    def holds_most_text(self, element: Element) -> bool:
        """Return whether the element contains over half of the page's non-link text."""
        unlinked = self._sums[0]
        return 2 * (unlinked[element.end] - unlinked[element.start]) > unlinked[-1]


def _flag_boilerplate(page: Page) -> None:
    totals = _ElementTotals(page.blocks)
    _flag_boilerplate_by_name(page, totals)
    headline, first_prose_index = _find_headline(page)
    _unflag_layout_containers(page, totals, headline)
    article = next(
        (node for node in headline.lineage() if node.end > first_prose_index), headline
    )
    if not any(element.suspect for element in article.lineage()):
        _flag_comment_threads(page, article, first_prose_index)


def _flag_boilerplate_by_name(page: Page, totals: _ElementTotals) -> None:
    article_elements: set[Element] = set()
    for element in page.elements:
        if element.tag in _ARTICLE_TAGS or element.parent in article_elements:
            article_elements.add(element)
        # Classes on html and body describe the page type, not its individual sections.
        if element.tag in ("html", "body") or element.start == element.end:
            continue
        name_tokens, id_tokens = _tokenize_class_names(
            element.classes
        ), _tokenize_class_names(element.id)
        element.names = frozenset().union(*name_tokens, *id_tokens)
        first_block = page.blocks[element.start]
        # Ignore ids generated from the heading text, which many sites use.
        heading_slug = (
            first_block.text.replace(" ", "-")
            if id_tokens and first_block.is_heading
            else ""
        )
        if id_tokens != _tokenize_class_names(heading_slug):
            name_tokens += id_tokens
        element.suspect = element.tag in _BOILERPLATE_TAGS or any(
            _is_boilerplate_name(words)
            or not totals.reads_like_an_article(element, first_block.is_heading)
            for words in name_tokens
            if words & _BOILERPLATE_WORDS
        )
        if element.suspect and _is_article_header(element, element in article_elements):
            element.suspect = False


def _unflag_layout_containers(
    page: Page, totals: _ElementTotals, headline: Element
) -> None:
    """Unflag containers of ``main``, or of the article and most of the text, regardless of name."""
    main_containers = set()
    article_containers = {headline}
    for element in reversed(page.elements):
        has_most_text = totals.holds_most_text(element)
        if element.tag == "main" or element in main_containers:
            main_containers.add(element.parent)
            element.suspect = False
        is_main_article = (
            element.tag == "article" and has_most_text and not element.suspect
        )
        if element.tag == "h1" or is_main_article or element in article_containers:
            article_containers.add(element.parent)
            element.suspect &= not (has_most_text and element.tag in _WRAPPER_TAGS)


def _is_article_header(element: Element, in_article: bool) -> bool:
    boilerplate_markers = (element.names & _BOILERPLATE_WORDS) | (
        {element.tag} & _BOILERPLATE_TAGS
    )
    has_article_name = bool((element.names | element.parent.names) & _ARTICLE_WORDS)
    return boilerplate_markers == {"header"} and (
        in_article or has_article_name or element.tag in HEADING_TAGS
    )


def _find_headline(page: Page) -> tuple[Element, int]:
    """Return the headline element and the index of the first prose block after it.

    Prefer an ``h1`` followed by prose, then an ``h2`` before all prose, then the root element.
    """
    last_by_tag, fallback = {}, None
    for index, block in enumerate(page.blocks):
        if not block.is_prose:
            last_by_tag[block.element.tag] = block.element
        elif "h1" in last_by_tag:
            return last_by_tag["h1"], index
        elif not fallback:
            fallback = last_by_tag.get("h2", page.elements[0]), index
    return fallback or (page.elements[0], 0)


def _flag_comment_threads(page: Page, article: Element, first_prose_index: int) -> None:
    """Flag user comments that cannot be identified by class or id.

    These are articles nested in the main article, or repeated containers with bylines after it.
    """
    sibling_groups = defaultdict(list)
    for element in page.elements:
        if (
            element.tag == article.tag == "article"
            and element.start > first_prose_index
        ):
            element.suspect |= element.start < article.end
        elif element.start >= article.end and element.end - element.start > 1:
            first_block = page.blocks[element.start]
            if element.tag in ("div", "li") and not (
                first_block.is_heading or first_block.is_prose
            ):
                sibling_groups[element.parent, element.tag, element.names].append(
                    element
                )
    for (thread, *_), replies in sibling_groups.items():
        if len(replies) >= _MIN_THREAD_COMMENTS and article.parent in (
            thread,
            thread.parent,
        ):
            for reply in replies:
                reply.suspect = True


def _iter_content_blocks(page: Page) -> Iterator[Block]:
    """Yield blocks, skipping boilerplate labels and sections with headings like "Comments"."""
    aside_end = 0
    aside_heading_tag = ""
    last_prose_index = -1
    for index, block in enumerate(page.blocks):
        element = block.element
        name_tokens = (
            _tokenize_class_names(block.classes) if element.tag != "pre" else []
        )
        if any(map(_is_boilerplate_name, name_tokens)) or _ADVERT_LABEL.fullmatch(
            block.text
        ):
            continue
        if block.is_heading and (
            index >= aside_end or element.tag <= aside_heading_tag
        ):
            aside_end, aside_heading_tag = index, element.tag
            if element.tag != "h1" and _ASIDE_HEADING.fullmatch(block.text):
                containers = (
                    node
                    for node in element.lineage()
                    if node.end - node.start > 1 or node.suspect
                )
                section = next(containers, element)
                # Between the headline and the body, "3 comments" is a count, not a section start.
                starts_aside = (
                    section.start == index or section.start <= last_prose_index
                )
                aside_end = section.end if starts_aside else index + 1
        if index >= aside_end:
            last_prose_index = index if block.is_prose else last_prose_index
            yield block


def _score_containers(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, float]:
    """Return a positive score for each candidate container, in document order."""
    for block in blocks:
        element, text = block.element, block.text
        element.n_chars += len(text) - text.count(" ")
        element.n_linked_chars += block.n_linked_chars
        n_commas = sum(map(text.count, ",，、،"))
        points = min(len(text) / 25, 1) + min(len(text) // 100, 3) + n_commas
        is_content_paragraph = element.tag in PARAGRAPH_TAGS and not element.suspect
        container = element.parent if is_content_paragraph else element
        for weight, ancestor in zip(_ANCESTOR_WEIGHTS, container.lineage()):
            ancestor.points += weight * points
            if ancestor.suspect:
                break
    for element in reversed(elements[1:]):
        if not element.suspect:
            element.parent.n_chars += element.n_chars
            element.parent.n_linked_chars += element.n_linked_chars
            element.parent.n_links += element.n_links
            if element.tag == "h1":
                element.parent.n_headline_chars += element.n_chars
            elif element.tag in _TITLE_TAGS:
                element.parent.n_headline_chars += element.n_headline_chars

    scores, boilerplate_depths = {}, {None: 0}
    for element in elements:
        boilerplate_depths[element] = depth = (
            boilerplate_depths[element.parent] + element.suspect
        )
        # Avoid selecting a lone advert or notice when the page has no article.
        is_too_short = (
            element.end - element.start < 2 or element.n_chars < 2 * MIN_PROSE_CHARS
        )
        if element.points and element.link_density < 1 and not (depth and is_too_short):
            score = _compute_prior_score(element) + element.points
            if depth:
                score = (
                    min(
                        score,
                        _BOILERPLATE_SCORE_CAP
                        * score
                        / (score + _BOILERPLATE_HALF_SATURATION),
                    )
                    / depth**2
                )
            scores[element] = score * (1 - element.link_density)
    return scores


def _compute_prior_score(element: Element) -> int:
    has_headline = 0 < element.n_headline_chars < element.n_chars
    return (
        _TAG_SCORES.get(element.tag, 0)
        + _CONTENT_BONUS * bool(element.names & _CONTENT_WORDS)
        + _HEADLINE_BONUS * (has_headline and element.tag not in ("html", "body"))
    )


def _is_link_list(element: Element) -> bool:
    return (
        element.tag not in PARAGRAPH_TAGS
        and element.n_links >= 2
        and element.link_density > 0.8
    )


def _find_article_root(candidate: Element) -> Element:
    """Return the candidate's enclosing ``article``, falling back to its outermost wrapper."""
    for element in candidate.lineage():
        if element.tag == "article":
            return element
    quote_and_list_tags = ("blockquote", "dl", "ol", "ul")
    while candidate.parent and (
        candidate.parent.n_chars == candidate.n_chars
        or candidate.tag in quote_and_list_tags
    ):
        candidate.parent.points = max(candidate.parent.points, candidate.points)
        candidate = candidate.parent
    return candidate


def _is_article_continuation(sibling: Element, root: Element) -> bool:
    """Return whether a sibling of the article root continues the same article."""
    if sibling.link_density >= 0.25 or (
        root.tag == "article" and root.n_headline_chars
    ):
        return False
    if sibling.tag in PARAGRAPH_TAGS:
        return sibling.tag == "h1" or root.tag != "article" or sibling.n_chars > 80
    if sibling.tag in _TITLE_TAGS:
        return True
    if 0 < sibling.n_headline_chars == sibling.n_chars:
        return not root.n_headline_chars
    same_tag_and_names = (sibling.tag, sibling.names) == (root.tag, root.names)
    if same_tag_and_names and (root.names or root.tag == "section"):
        return True
    return sibling.points * (1 - sibling.link_density) >= max(
        5, _SIBLING_SCORE_RATIO * root.points
    )
