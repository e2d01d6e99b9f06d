"""Detect boilerplate from a page's own markup.

Reader comments and rotating ads vary between pages just as articles do, and a single-page site has
nothing to compare against. Entropy-based detection misses those cases, so these heuristics supplement it.
"""

import re
from itertools import islice

from cohortlens.llm.dom import Element, Page, is_hidden

# Tags, ARIA roles, and keywords in ids and class names that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu menubar dialog alertdialog alert".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar footer sidebar related "
    "notice cookie cookies consent popup modal newsletter subscribe share sharing social copyright "
    "ad ads advert adverts advertisement advertising banner promo sponsor sponsored comment comments replies".split()
)
# Class name prefixes that describe a state or a topic, as in "has-sidebar" or "tag-social".
QUALIFIER_KEYWORDS = frozenset("has no with without is tag category".split())
# Class name suffixes that describe a state, as in "comments-open".
STATE_KEYWORDS = frozenset("open closed enabled disabled free".split())
ARTICLE_KEYWORDS = frozenset("article entry post story content".split())
# Headings, with digits and punctuation stripped, that introduce a comment section or links to other pages.
BOILERPLATE_HEADINGS = frozenset(
    "comment|comments|reader comments|replies|leave a comment|leave a reply|kommentare|commentaires|comentarios|"
    "related articles|related posts|related stories|you may also like|most read|share this|advertisement".split(
        "|"
    )
)

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NON_LETTER_PATTERN = re.compile(r"[\W\d]+")
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())


def find_article_elements(page: Page) -> set[Element]:
    """Return the elements marked up as an article or as main content, and their descendants."""
    article_elements = set()
    for element in page.elements:
        if (
            element.parent in article_elements
            or element.tag in ("article", "main")
            or element.attributes.get("role") == "main"
        ):
            article_elements.add(element)
    return article_elements


def find_articles_with_headline(page: Page) -> set[Element]:
    """Return the ``<article>`` elements that contain an ``<h1>``, and their descendants."""
    outermost_article = {}
    for element in page.elements:
        outermost_article[element] = outermost_article.get(element.parent) or (
            element if element.tag == "article" else None
        )
    articles_with_headline = {
        outermost_article[element] for element in page.elements if element.tag == "h1"
    } - {None}
    return {
        element
        for element, article in outermost_article.items()
        if article in articles_with_headline
    }


def _has_boilerplate_name(element: Element, in_article: bool) -> bool:
    # Ignore heading ids, which are slugs of the heading text, as in "related-work".
    element_id = (
        ""
        if element.tag in _SUBHEADING_TAGS or element.tag == "h1"
        else element.attributes.get("id", "")
    )
    for name in f"{element_id} {element.attributes.get('class', '')}".split():
        words = [word.lower() for word in _WORD_PATTERN.findall(name)]
        is_page_header = (
            "header" in words and not in_article and ARTICLE_KEYWORDS.isdisjoint(words)
        )
        if (
            (is_page_header or not BOILERPLATE_KEYWORDS.isdisjoint(words))
            and words[0] not in QUALIFIER_KEYWORDS
            and words[-1] not in STATE_KEYWORDS
        ):
            return True
    return False


def _find_content_wrappers(page: Page) -> set[Element]:
    """Return the elements that wrap the main content, or a headline and most of the text, regardless of id or class.

    If the page has no headline, the first article is used in its place.
    """
    text_lengths = dict.fromkeys(page.elements, 0)
    for block in page.blocks:
        text_lengths[block.element] += len(block.text)
    containers_by_tag = {"main": set(), "h1": set()}
    if not any(element.tag == "h1" for element in page.elements):
        containers_by_tag["h1"].update(
            islice(
                (element for element in page.elements if element.tag == "article"), 1
            )
        )
    for element in reversed(page.elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
        for tag, containers in containers_by_tag.items():
            if element.tag == tag or element in containers:
                containers.update((element, element.parent))
    return containers_by_tag["main"] | {
        element
        for element in containers_by_tag["h1"]
        if 2 * text_lengths[element] > text_lengths[page.elements[0]]
    }


def _find_boilerplate_by_heading(page: Page) -> set[Element]:
    """Return the elements whose first text is a child heading in ``BOILERPLATE_HEADINGS``.

    A heading that is the first text on the page is ignored.
    """
    sections, seen = set(), set()
    for element, text, _ in page.blocks:
        is_boilerplate_heading = (
            element.tag in _SUBHEADING_TAGS
            and _NON_LETTER_PATTERN.sub(" ", text).strip().lower()
            in BOILERPLATE_HEADINGS
        )
        if is_boilerplate_heading and seen and element.parent not in seen:
            sections.add(element.parent)
        while element and element not in seen:
            seen.add(element)
            element = element.parent
    return sections


def find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the elements that are hidden or marked as menus, ads, forms, comments, etc., and their descendants."""
    articles = find_article_elements(page)
    wrappers = _find_content_wrappers(page)
    heading_matches = _find_boilerplate_by_heading(page)
    boilerplate = set()
    for element in page.elements:
        tag = element.tag
        attributes = element.attributes
        in_article = element in articles
        is_definite = (
            element.parent in boilerplate
            or tag in BOILERPLATE_TAGS
            or (tag == "header" and not in_article)
        )
        is_likely = tag == "form" or element in heading_matches
        if attributes and not is_definite:
            is_definite = (
                is_hidden(attributes) or attributes.get("role") in BOILERPLATE_ROLES
            )
            is_likely = is_likely or _has_boilerplate_name(element, in_article)
        if is_definite or (is_likely and element not in wrappers):
            boilerplate.add(element)
    return boilerplate
