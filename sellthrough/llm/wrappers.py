"""Infer a site's template as a union-free regular expression over the tokens of its pages.

See Crescenzi et al., "RoadRunner: Towards Automatic Data Extraction from Large Web Sites" (VLDB 2001). One page
is the initial wrapper, and each subsequent page is aligned with it. Mismatched text becomes a slot, a recurring
sequence becomes a repeated group, and a sequence missing from one side becomes optional. Wrappers align with each
other in the same way, so subsets of a site can be learned independently and then merged.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import accumulate, compress

import xxhash

from sellthrough.llm.furniture import (
    CONTENT_TAGS,
    MAIN_CONTENT_TAGS,
    is_boilerplate,
    is_hidden,
    has_boilerplate_label,
)
from sellthrough.llm.html_tokens import CLOSE_TOKEN, HEADING_TAGS, TEXT_TOKEN, TextBlock

ROOT_LABEL = "page"
MAX_DEPTH = 64
MAX_GROUP_SIZE = 32
WITNESSES = 3

# Prose tags can appear in any order. Container tags are too generic to identify an element's role in a template.
PROSE_TAGS = (HEADING_TAGS - {"h1"}) | {
    TEXT_TOKEN,
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "figure",
    "li",
    "dt",
    "dd",
}
_CONTAINER_TAGS = frozenset({"div", "section", "article", "table", "tr", "td"})


@dataclass(eq=False)
class Term:
    """A template node, either an element with child terms or a text slot, and its observed statistics.

    ``groups`` holds the first and last index of each repeated sequence of children. ``constant`` is the hash of
    a slot's text as long as it has never varied, and ``witnesses`` holds the lowest hashes of up to `WITNESSES`
    distinct pages containing it. ``blocks`` holds the indices of a single page's text blocks that fill the slot.

    When rare children are pruned, their ``chars`` and ``linked`` counts roll up to the parent, and all their tags
    go into ``rare_tags``. ``rare_weight`` is the amount of their unlinked, non-boilerplate text, ``rare_prose`` is
    the portion from `PROSE_TAGS` children, and ``rare_text_tags`` holds the tags enclosing that text.
    """

    label: str
    key: str
    children: list["Term"] = field(default_factory=list)
    groups: list[tuple[int, int]] = field(default_factory=list)
    optional: bool = False
    count: int = 1
    chars: int = 0
    linked: int = 0
    constant: int | None = None
    witnesses: list[int] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    rare_weight: int = 0
    rare_prose: int = 0
    rare_tags: Sequence[str] = ()
    rare_text_tags: Sequence[str] = ()

    @property
    def tag(self) -> str:
        """The label without its class names."""
        return self.label.partition(".")[0]

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            term = stack.pop()
            yield term
            stack += reversed(term.children)

    def absorb(self, other: "Term") -> None:
        """Merge ``other`` into this term so it matches everything either did. ``other`` must not be reused."""
        self.optional |= other.optional
        self.count += other.count
        self.chars += other.chars
        self.linked += other.linked
        self.blocks += other.blocks
        if other.rare_tags:
            self.rare_weight += other.rare_weight
            self.rare_prose += other.rare_prose
            self.rare_tags = sorted({*self.rare_tags, *other.rare_tags})
            self.rare_text_tags = sorted({*self.rare_text_tags, *other.rare_text_tags})
        if self.constant != other.constant:
            self.constant, self.witnesses = None, []
        elif self.witnesses != other.witnesses:
            self.witnesses = sorted({*self.witnesses, *other.witnesses})[:WITNESSES]
        if not (self.children or other.children):
            return
        merged, index_maps = [], ([], [])
        for pair in align(self.children, other.children):
            for indices, term in zip(index_maps, pair):
                if term:
                    indices.append(len(merged))
            merged.append(pair[0] or pair[1])
            if all(pair):
                pair[0].absorb(pair[1])
            else:
                merged[-1].optional = True
        if self.groups or other.groups:
            spans = {
                (indices[a], indices[b])
                for indices, term in zip(index_maps, (self, other))
                for a, b in term.groups
            }
            self.groups = _merge_overlapping_groups(merged, spans)
        self.children = merged

    def keep_children(self, mask: list[bool]) -> None:
        """Keep only the children selected by ``mask`` and reindex the groups accordingly."""
        offsets = [0, *accumulate(mask)]
        self.children = list(compress(self.children, mask))
        self.groups = [
            (offsets[a], offsets[b + 1] - 1)
            for a, b in self.groups
            if offsets[b + 1] > offsets[a]
        ]

    def expression(self) -> str:
        """Render the term as a regular expression over the tokens ``<label>``, ``</>`` and `TEXT_TOKEN`."""
        parts = [child.expression() for child in self.children]
        for first, last in self.groups:
            parts[first] = "(" + parts[first]
            parts[last] += ")+"
        pattern = (
            TEXT_TOKEN
            if self.label == TEXT_TOKEN
            else f"<{self.label}>{''.join(parts)}</>"
        )
        return f"({pattern})?" if self.optional else pattern

    def to_json(self) -> str:
        """Serialize the term to JSON, omitting the page-specific ``blocks``."""
        return json.dumps(
            self,
            default=lambda term: {
                k: v for k, v in vars(term).items() if k != "blocks" and v
            },
        )

    @staticmethod
    def from_json(encoded: str) -> "Term":
        """Deserialize a term produced by `to_json`."""
        return json.loads(encoded, object_hook=lambda fields: Term(**fields))


def build_page_pattern(tokens: list[str], blocks: list[TextBlock]) -> Term:
    """Build the wrapper for one page, using `_flattened` to drop redundant containers in very deep nesting."""
    stack = [Term(ROOT_LABEL, ROOT_LABEL)]
    block_index = 0
    texts = ["".join(block.pieces).strip() for block in blocks]
    page_hash = xxhash.xxh3_64_intdigest("".join(texts).encode())
    for token in _flattened(tokens, texts, blocks):
        if token == TEXT_TOKEN:
            slot = Term(
                TEXT_TOKEN,
                TEXT_TOKEN,
                chars=len(texts[block_index]),
                linked=blocks[block_index].linked,
                blocks=[block_index],
            )
            slot.constant, slot.witnesses = xxhash.xxh3_64_intdigest(
                texts[block_index].encode()
            ), [page_hash]
            stack[-1].children.append(slot)
            block_index += 1
        elif token == CLOSE_TOKEN:
            element = _group_repeats(stack.pop())
            if element.children:
                stack[-1].children.append(element)
        else:
            stack.append(Term(token, token))
    return _group_repeats(stack[0])


def _flattened(
    tokens: list[str], texts: list[str], blocks: list[TextBlock]
) -> list[str]:
    """Remove redundant containers from very deeply nested chains, such as those caused by unclosed tags.

    A container is redundant if it has no role or the same role as an ancestor. There are few distinct roles, so the
    remaining depth is bounded, while boilerplate, hidden elements and articles still enclose their text at any depth.
    """
    if tokens.count(CLOSE_TOKEN) <= 2 * MAX_DEPTH:
        return tokens
    if (
        max(
            accumulate(
                -1 if token == CLOSE_TOKEN else token != TEXT_TOKEN for token in tokens
            )
        )
        <= 2 * MAX_DEPTH
    ):
        return tokens
    roles = _compute_element_roles(tokens, texts, blocks)
    output_tokens = []
    stack = []
    open_roles = set()
    for index, token in enumerate(tokens):
        should_keep = True
        if token == CLOSE_TOKEN:
            should_keep, role = stack.pop()
            if should_keep:
                open_roles.discard(role)
        elif token != TEXT_TOKEN:
            role = roles.get(index)
            should_keep = role is None or (any(role) and role not in open_roles)
            stack.append((should_keep, role))
            if should_keep:
                open_roles.add(role)
        if should_keep:
            output_tokens.append(token)
    return output_tokens


def _compute_element_roles(
    tokens: list[str], texts: list[str], blocks: list[TextBlock]
) -> dict[int, tuple]:
    """Return the role of each element in a very deeply nested chain, keyed by the index of its opening token.

    A chain has at least `MAX_DEPTH` levels above and below it. It extends downward while its labels repeat, so it
    ends at the same element on every page of a site, regardless of content depth.
    """
    chars = [0, *accumulate(map(len, texts))]
    linked = [0, *accumulate(block.linked for block in blocks)]
    deep_elements = []
    stack = []
    heights = [0]
    last_index_by_tag = {}
    block_index = 0
    last_closed = None
    for index, token in enumerate(tokens):
        if token == TEXT_TOKEN:
            block_index += 1
        elif token != CLOSE_TOKEN:
            last_index_by_tag[token.partition(".")[0]], last_closed = index, None
            stack.append((index, block_index))
            heights.append(0)
        else:
            (start, first_block), height = stack.pop(), heights.pop()
            heights[-1], label = max(heights[-1], height + 1), tokens[start]
            if len(stack) >= MAX_DEPTH:
                tags = {
                    tag
                    for tag in CONTENT_TAGS
                    if last_index_by_tag.get(tag, -1) >= start
                }
                sizes = (
                    chars[block_index] - chars[first_block],
                    linked[block_index] - linked[first_block],
                    chars[-1],
                )
                main_tags = MAIN_CONTENT_TAGS & {label.partition(".")[0]}
                boilerplate = is_boilerplate(label, tags, *sizes)
                role = (
                    main_tags,
                    boilerplate,
                    "header" in label,
                    is_hidden(label),
                    has_boilerplate_label(label),
                )
                deep_elements.append(
                    (start, stack[-1][0], height >= MAX_DEPTH, last_closed, role)
                )
            last_closed = label
    roles = {}
    chain_labels = {
        tokens[start]
        for start, _, has_deep_subtree, *_ in deep_elements
        if has_deep_subtree
    }
    for start, parent, has_deep_subtree, last_child, role in reversed(deep_elements):
        if has_deep_subtree or (
            parent in roles and {tokens[start], last_child} <= chain_labels
        ):
            roles[start] = role
    return roles


def align(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences in order, matching by structural key first and by label in the remaining gaps."""
    if [term.key for term in left] == [term.key for term in right]:
        return zip(left, right)
    return _align_by_traits(left, right, ["key", "label"])


def _align_by_traits(
    left: list[Term], right: list[Term], attrs: list[str]
) -> Iterator[tuple[Term | None, Term | None]]:
    if not (left and right and attrs):
        yield from ((term, None) for term in left)
        yield from ((None, term) for term in right)
        return
    sequences = ([getattr(term, attrs[0]) for term in side] for side in (left, right))
    left_pos = right_pos = 0
    for left_start, right_start, size in SequenceMatcher(
        None, *sequences
    ).get_matching_blocks():
        yield from _align_by_traits(
            left[left_pos:left_start], right[right_pos:right_start], attrs[1:]
        )
        left_pos = left_start + size
        right_pos = right_start + size
        yield from zip(left[left_start:left_pos], right[right_start:right_pos])


def _group_repeats(element: Term) -> Term:
    """Collapse recurring sequences of an element's children into repeated groups.

    A recurring term counts as a repetition if the sequence starting at its previous occurrence repeats in full,
    is all prose, or already forms a group.
    """
    terms = element.children
    if terms and element.tag in _CONTAINER_TAGS:
        element.key = f"{element.label}>{terms[0].key}"
    if len(terms) < 2:
        return element
    merged = []
    last_index_by_key = {}
    spans = set()
    index = 0
    while index < len(terms):
        term = terms[index]
        start = last_index_by_key.get(terms[index].key, len(merged))
        group = merged[start:] if len(merged) - start <= MAX_GROUP_SIZE else []
        lookahead = terms[index : index + len(group)]
        if group and [existing.key for existing in group] == [
            new.key for new in lookahead
        ]:
            for existing, new in zip(group, lookahead):
                existing.absorb(new)
            index += len(group) - 1
        elif group and all(
            existing.tag in PROSE_TAGS or existing.count > 1 for existing in group
        ):
            group[0].absorb(term)
            for existing in group:
                existing.optional = True
        else:
            last_index_by_key[term.key], group = len(merged), []
            merged.append(term)
        if group:
            spans.add((start, len(merged) - 1))
        index += 1
    element.children, element.groups = merged, _merge_overlapping_groups(merged, spans)
    return element


def _merge_overlapping_groups(
    terms: list[Term], spans: set[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Merge overlapping groups and mark their terms optional, so the result matches everything the originals did."""
    groups = []
    for first, last in sorted(spans):
        if groups and first <= groups[-1][1]:
            first = groups[-1][0]
            last = max(last, groups.pop()[1])
            for term in terms[first : last + 1]:
                term.optional = True
        groups.append((first, last))
    return groups
