"""Tokenize possibly malformed HTML into a balanced stream of block-level tags and text blocks."""

import html
import re
from typing import NamedTuple

TEXT_TOKEN = "#text"
CLOSE_TOKEN = "/"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p"}

# Elements that start a new text block. All others are treated as inline.
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol pre section summary table td th tr ul""".split()
)
# Elements whose content is not body text.
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg|select|button|canvas|video|audio|object"
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)|!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?)",
    re.I | re.S,
)
_SKIPPED_TAG_END_REGEXES = {
    name: re.compile(rf"</{name}(?![\w-])[^>]*+>?", re.I)
    for name in _SKIPPED_TAGS_PATTERN.split("|")
}
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Matches digits and class names that describe state or topic rather than structure, e.g. "has-sidebar", "tag-cookies".
_LABEL_NOISE_RE = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*|[\d.]+")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class TextBlock(NamedTuple):
    """A block of text, stored as the fragments between inline tags and the number of characters inside links."""

    pieces: list[str]
    linked: int

    def text(self) -> str:
        """Return the block's text with HTML entities decoded and whitespace collapsed."""
        return " ".join("".join(map(html.unescape, self.pieces)).split())


def tokenize(page: str) -> tuple[list[str], list[TextBlock]]:
    """Return the page's tokens and one text block per `TEXT_TOKEN`.

    A token is `TEXT_TOKEN`, `CLOSE_TOKEN`, or the label of an opening element: its tag name and its class, id and
    role values, joined by dots. Missing end tags are inserted and unmatched ones are ignored.
    """
    tokens, blocks, stack, fragments = [], [], [], []
    depths_by_tag = {name: [] for name in _BLOCK_TAGS}
    link_chars = 0
    in_link = False
    position = 0
    unclosed_tags = set()

    def close_to_depth(depth: int) -> None:
        while len(stack) > depth:
            depths_by_tag[stack.pop()].pop()
            tokens.append(CLOSE_TOKEN)

    def get_innermost_depth(tags: set[str]) -> int:
        return max(
            (depths_by_tag[tag][-1] for tag in tags if depths_by_tag[tag]), default=-1
        )

    while True:
        match = _MARKUP_RE.search(page, position)
        fragment = page[position : match.start() if match else None]
        if fragment and (fragments or not fragment.isspace()):
            fragments.append(fragment)
            link_chars += len(fragment) * in_link
        closing, name, attributes = match.groups("") if match else ("", "", "")
        name = name.lower()
        if fragments and (name in _BLOCK_TAGS or not match):
            tokens.append(TEXT_TOKEN)
            blocks.append(TextBlock(fragments, link_chars))
            fragments, link_chars = [], 0
        if not match:
            close_to_depth(0)
            return tokens, blocks
        position = match.end()

        if name in _BLOCK_TAGS and closing:
            if depths_by_tag[name]:
                close_to_depth(depths_by_tag[name][-1])
        elif name in _BLOCK_TAGS:
            if stack and stack[-1] in PARAGRAPH_TAGS:
                close_to_depth(len(stack) - 1)
            if name in _IMPLIED_END_TAGS:
                element_depth, boundary_depth = map(
                    get_innermost_depth, _IMPLIED_END_TAGS[name]
                )
                if element_depth > boundary_depth:
                    close_to_depth(element_depth)
            depths_by_tag[name].append(len(stack))
            stack.append(name)
            tokens.append(_build_label(name, attributes) if attributes else name)
        elif name == "a":
            in_link = not closing and "href" in attributes.lower()
        elif name in ("br", "hr") and fragments:
            fragments.append(" ")
        elif (
            name in _SKIPPED_TAG_END_REGEXES
            and not closing
            and not attributes.endswith("/")
            and name not in unclosed_tags
        ):
            if end_tag := _SKIPPED_TAG_END_REGEXES[name].search(page, position):
                position = end_tag.end()
            elif name in ("script", "style"):
                position = len(page)
            else:
                unclosed_tags.add(name)


def _build_label(name: str, attributes: str) -> str:
    """Build an element label without digits or state/topic classes, so ``post-17`` and ``post-18`` share a label."""
    words = set()
    for key, *values in _ATTRIBUTE_RE.findall(attributes.lower()):
        value = "".join(values)
        if key in ("class", "role") or (key == "id" and name not in HEADING_TAGS):
            words.update(_LABEL_NOISE_RE.sub("", value).split())
        elif key == "hidden" or (key == "style" and _HIDDEN_STYLE_RE.search(value)):
            words.add("hidden")
    return ".".join([name, *sorted(words)])
