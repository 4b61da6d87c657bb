"""Identify the wrapper slots that hold the main content, using statistics from all of a site's pages."""

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial

from sellthrough.llm.furniture import MAIN_CONTENT_TAGS, is_boilerplate
from sellthrough.llm.html_tokens import HEADING_TAGS, TEXT_TOKEN
from sellthrough.llm.wrappers import PROSE_TAGS, WITNESSES, Term, align

_HEADLINE_TAGS = frozenset({"h1"})

_SlotReader = Callable[[Term], Iterator[Term]]


class Article:
    """The main content region of a wrapper.

    Consists of the element found by descending towards the most variable, non-link text, plus the preceding
    headline. Boilerplate, link lists and template text are excluded.
    """

    def __init__(self, wrapper: Term) -> None:
        self.wrapper = wrapper
        self.slots = set(_iter_content_slots(wrapper, _count_chars(wrapper)))
        main_terms = [
            term
            for term in wrapper.walk()
            if _has_main_content_markup(term) and self._chars_in(term)
        ]
        candidates = self.slots & {
            slot for term in main_terms or [wrapper] for slot in term.walk()
        }
        # If every page on the site shows the same article, constant text does not indicate template text.
        if any(slot.constant is None for slot in candidates):
            headlines = {
                slot
                for term in main_terms
                for heading in _iter_headlines(term)
                for slot in heading.children
            }
            self.slots -= {
                slot for slot in self.slots if _is_template(slot, wrapper.count)
            } - headlines
        self.region = wrapper
        while child := self._main_child(self.region):
            self.region = child
        self.inside = set(self.region.walk())
        self.headed = self._shows(self.region, _HEADLINE_TAGS)
        self.forgotten = self.region.tag != "article" and self._forgot(
            self.region, MAIN_CONTENT_TAGS
        )
        self.slots &= self.inside | set(self._headline())

    def blocks(self, page: Term) -> list[int]:
        """Return the indices of the page's article blocks, in document order.

        A page with a different layout and no content in the wrapper's region is treated as its own wrapper. The
        same fallback applies to every page if the article element itself was pruned from the wrapper.
        """
        matches = {} if self.forgotten else dict(self._blocks(self.wrapper, page))
        if self.wrapper is page:
            return sorted(matches)
        if any(matches.values()):
            needs_headline = not self.headed and all(matches.values())
            return (
                self._page_headline(page, min(matches)) if needs_headline else []
            ) + sorted(matches)
        fallback = Article(page)
        template = set(_iter_template_blocks(self.wrapper, page, self.wrapper.count))
        return [
            block
            for block in fallback.blocks(page)
            if block not in template or _has_main_content_markup(fallback.region)
        ]

    def _blocks(
        self, wrapper_term: Term, page_term: Term
    ) -> Iterator[tuple[int, bool]]:
        """Yield each content block and whether it is in the region, including region content the wrapper lacks."""
        if wrapper_term in self.slots:
            yield from (
                (block, wrapper_term in self.inside) for block in page_term.blocks
            )
        for wrapper_child, page_child in (
            align(wrapper_term.children, page_term.children)
            if page_term.children
            else ()
        ):
            if wrapper_child and page_child:
                yield from self._blocks(wrapper_child, page_child)
            elif page_child and wrapper_term in self._readers:
                yield from (
                    (block, True)
                    for slot in self._readers[wrapper_term](page_child)
                    for block in slot.blocks
                )

    @cached_property
    def _readers(self) -> dict[Term, _SlotReader]:
        """Readers from `_iter_child_readers` for the region's elements that have text or pruned children."""
        readers = _iter_child_readers(self.wrapper, _count_chars(self.wrapper))
        return {
            t: reader
            for t, reader in readers
            if t in self.inside and (t.rare_tags or self._chars_in(t))
        }

    def _chars_in(self, term: Term) -> int:
        return sum(_slot_weight(slot) for slot in term.walk() if slot in self.slots)

    def _forgot(self, term: Term, tags: frozenset[str]) -> bool:
        """Return whether children pruned directly from this term had text inside any of the tags."""
        return not tags.isdisjoint(term.rare_text_tags) and term in self.slots

    def _shows(self, term: Term, tags: frozenset[str]) -> bool:
        """Return whether the term's subtree has text inside any of the tags."""
        return any(
            (t.tag in tags and self._chars_in(t)) or self._forgot(t, tags)
            for t in term.walk()
        )

    def _main_child(self, parent: Term) -> Term | None:
        """Return the child that contains the article, or None if no single child does."""
        weights = {
            child: weight
            for child in parent.children
            if (weight := self._chars_in(child))
        }
        if parent.tag == "article" or not weights:
            return None
        with_headline = [
            child for child in weights if self._shows(child, _HEADLINE_TAGS)
        ]
        scores = {
            child: (child in with_headline, weights[child])
            for child in weights
            if self._shows(child, MAIN_CONTENT_TAGS)
        }
        if self._forgot(parent, MAIN_CONTENT_TAGS):
            scores[None] = (self._forgot(parent, _HEADLINE_TAGS), parent.rare_weight)
        if scores:
            return max(scores, key=scores.get)
        for child in with_headline:
            if any(
                term.tag == "p" and term.count > child.count and self._chars_in(term)
                for term in child.walk()
            ):
                return child
        heaviest = max(weights, key=weights.get)
        prose_weight = parent.rare_prose + sum(
            weight for child, weight in weights.items() if child.tag in PROSE_TAGS
        )
        is_single_container = (
            heaviest.count <= parent.count
            and heaviest.tag not in PROSE_TAGS | HEADING_TAGS
        )
        total_weight = parent.rare_weight + sum(weights.values())
        return (
            heaviest
            if is_single_container
            and weights[heaviest] > max(total_weight / 2, 10 * prose_weight)
            else None
        )

    def _headline(self) -> list[Term]:
        """Return the slots of the last ``h1`` before the region, unless the region has its own headline."""
        if self.headed:
            return []
        headline_slots = []
        for term in self.wrapper.walk():
            if term is self.region:
                break
            if term.tag == "h1" and self._chars_in(term):
                headline_slots = term.children
        return headline_slots

    def _page_headline(self, page: Term, before_block: int) -> list[int]:
        """Return the page's last headline before a block, for sites where the headline's label varies by page."""
        slots = set(_iter_headline_slots(page)).intersection(
            _iter_content_slots(page, _count_chars(page))
        )
        blocks = {
            block for slot in slots for block in slot.blocks if block < before_block
        }
        return sorted(
            blocks.difference(
                _iter_template_blocks(self.wrapper, page, self.wrapper.count)
            )
        )[-1:]


def prune_rare_terms(wrapper: Term, max_count: int) -> None:
    """Prune terms seen at most ``max_count`` times, rolling the statistics `Article` needs up into their parents."""
    readers = dict(_iter_child_readers(wrapper, _count_chars(wrapper)))
    for term in wrapper.walk():
        for child in (child for child in term.children if child.count <= max_count):
            slots = set(
                readers[term](child)
                if term in readers
                else _iter_content_slots(child, math.inf)
            )
            subtree, weight = list(child.walk()), sum(map(_slot_weight, slots))
            term.chars += sum(node.chars for node in subtree)
            term.linked += sum(node.linked for node in subtree)
            term.rare_weight += weight
            term.rare_prose += weight * (child.tag in PROSE_TAGS)
            term.rare_tags = sorted(_collect_tags(child).union(term.rare_tags))
            text_tags = {
                node.tag for node in subtree if not slots.isdisjoint(node.walk())
            }
            term.rare_text_tags = sorted(
                text_tags.union(
                    term.rare_text_tags, *(slot.rare_text_tags for slot in slots)
                )
            )
        term.keep_children([child.count > max_count for child in term.children])


def _slot_weight(slot: Term) -> int:
    return slot.rare_weight or max(slot.chars - slot.linked, 1)


def _collect_tags(term: Term) -> set[str]:
    return {tag for node in term.walk() for tag in (node.tag, *node.rare_tags)}


def _count_chars(term: Term) -> int:
    return sum(slot.chars for slot in term.walk())


def _iter_headlines(term: Term) -> Iterator[Term]:
    return (node for node in term.walk() if node.tag == "h1")


def _iter_headline_slots(term: Term) -> Iterator[Term]:
    yield from (slot for heading in _iter_headlines(term) for slot in heading.children)
    yield from (node for node in term.walk() if "h1" in node.rare_text_tags)


def _has_main_content_markup(term: Term) -> bool:
    """Return whether the term's tag explicitly marks it as main content."""
    return term.tag in MAIN_CONTENT_TAGS


def _is_template(slot: Term, n_pages: int) -> bool:
    """Return whether the slot has the same text on most pages, and not merely because the pages are duplicates."""
    return len(slot.witnesses) == WITNESSES and 2 * slot.count > n_pages


def _iter_template_blocks(
    wrapper_term: Term, page_term: Term, n_pages: int
) -> Iterator[int]:
    if (
        _is_template(wrapper_term, n_pages)
        and wrapper_term.constant == page_term.constant
    ):
        yield from page_term.blocks
    for pair in align(wrapper_term.children, page_term.children):
        if all(pair):
            yield from _iter_template_blocks(*pair, n_pages)


def _iter_content_slots(
    term: Term, page_chars: float, marked: bool = False
) -> Iterator[Term]:
    """Yield the slots outside boilerplate elements, plus the headline slots in an article's own header.

    An element is yielded in place of any slots that were pruned from it.
    """
    if term.label == TEXT_TOKEN:
        yield term
    elif not _is_boilerplate(term, page_chars):
        if term.rare_weight:
            yield term
        for child in term.children:
            yield from _iter_content_slots(
                child, page_chars, marked or _has_main_content_markup(term)
            )
    elif marked and "header" in term.label:
        yield from _iter_headline_slots(term)


def _iter_child_readers(
    term: Term, page_chars: float, marked: bool = False
) -> Iterator[tuple[Term, _SlotReader]]:
    """Yield each term that `_iter_content_slots` descends into, with a reader that extracts a new child's slots."""
    if not _is_boilerplate(term, page_chars):
        marked = marked or _has_main_content_markup(term)
        yield term, partial(_iter_content_slots, page_chars=math.inf, marked=marked)
        for child in term.children:
            yield from _iter_child_readers(child, page_chars, marked)
    elif marked and "header" in term.label:
        yield from ((node, _iter_headline_slots) for node in term.walk())


def _is_boilerplate(term: Term, page_chars: float) -> bool:
    link_chars = sum(slot.linked for slot in term.walk())
    return is_boilerplate(
        term.label, _collect_tags(term), _count_chars(term), link_chars, page_chars
    )
