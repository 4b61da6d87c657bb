"""Distinguish page boilerplate, such as menus, footers and comments, from candidate article content."""

import re

from sellthrough.llm.html_tokens import HEADING_TAGS

# Semantic tags that mark the main content, and the full set of content tags that `is_boilerplate` checks for.
MAIN_CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_TAGS = MAIN_CONTENT_TAGS | {"p", "h1"}

# Tag names, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disclaimer footer form gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)


def is_hidden(label: str) -> bool:
    """Return whether the element is marked as hidden."""
    return "hidden" in label.split(".")


def has_boilerplate_label(label: str) -> bool:
    """Return whether the element's tag, class, id or role contains a boilerplate keyword."""
    return not _BOILERPLATE_KEYWORDS.isdisjoint(re.split("[-_.]", label))


def is_boilerplate(
    label: str, tags: set[str], total_chars: int, link_chars: int, page_chars: float
) -> bool:
    """Classify an element by its label, the ``tags`` at and below it, its text length and its link density."""
    tag = label.partition(".")[0]
    if is_hidden(label):
        return True
    if tag in ("main", "h1"):
        return False
    if has_boilerplate_label(label):
        # The article may still be inside: a page can be wrapped in a form, name its layout after the sidebar,
        # or leave its menu unclosed.
        contains_article = (
            "h1" in tags
            and 2 * total_chars > page_chars
            and (tag != "header" or "article" in tags)
        )
        return not ("main" in tags or contains_article)
    if tag in HEADING_TAGS | {"li", "td", "th", "tr"} or tags & CONTENT_TAGS:
        return False
    return 3 * link_chars > 2 * total_chars
