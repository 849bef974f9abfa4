"""Parsing of HTML into *leaves* (runs of text between block tags) and their feature vectors."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pageloom.llm.html import markup
from pageloom.llm.kernels.text import TextBatch

_WORD_HASH_BUCKETS = 64
_PATH_BYTES = -(-markup.PATH_BITS // 8)
_N_LAYOUT_FEATURES = 6
N_FEATURES = markup.PATH_BITS + _WORD_HASH_BUCKETS + _N_LAYOUT_FEATURES + 2

_BLOCK_TAG_SET = frozenset(markup.BLOCK_TAGS)
# For elements with optional end tags: the open elements that each start tag implicitly closes.
_CELLS, _TERMS = {"td", "th"}, {"dd", "dt"}
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "option": {"option"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}


class Leaf(NamedTuple):
    """A run of text with the bitmask of its ancestor elements and its layout features.

    A leaf is normally a whole output ``line``, but an inline element that may be boilerplate, such
    as an advert, splits the line into several leaves. ``spaced`` is the text with its original
    whitespace.
    """

    text: str
    path: int
    layout: tuple[float, ...]
    line: int
    spaced: str


def parse_leaves(html: str | None) -> list[Leaf]:
    """Parse a page into leaves, decoding character references and collapsing whitespace."""
    parser = _LeafParser()
    parser.feed(html or "")
    parser.close()
    return parser.leaves()


def leaves_to_text(leaves: Iterable[Leaf]) -> str:
    """Join an ordered subset of a page's leaves into text, one block per line."""
    lines = groupby(leaves, key=lambda leaf: leaf.line)
    return "\n".join(
        " ".join("".join(leaf.spaced for leaf in line).split()) for _, line in lines
    )


def featurize_leaves(leaves: Sequence[Leaf]) -> np.ndarray:
    """Return one feature row per leaf: tag path, hashed bag of words, layout and text length."""
    n_leaves = len(leaves)
    paths = b"".join(leaf.path.to_bytes(_PATH_BYTES, "little") for leaf in leaves)
    paths = np.frombuffer(paths, np.uint8).reshape(n_leaves, _PATH_BYTES)
    words = TextBatch.of(pa.array([leaf.text for leaf in leaves], pa.string())).words()
    buckets = np.repeat(np.arange(n_leaves) * _WORD_HASH_BUCKETS, words.counts)
    buckets += (words.hashes() % _WORD_HASH_BUCKETS).astype(np.int64)
    term_counts = np.bincount(buckets, minlength=n_leaves * _WORD_HASH_BUCKETS).reshape(
        n_leaves, _WORD_HASH_BUCKETS
    )
    feature_groups = [
        np.unpackbits(paths, axis=1, count=markup.PATH_BITS, bitorder="little"),
        term_counts / (words.counts[:, None] + 3),
        np.array([leaf.layout for leaf in leaves]).reshape(
            n_leaves, _N_LAYOUT_FEATURES
        ),
        np.log1p(np.column_stack([words.counts, words.texts.lengths / 6])) / 2 - 1,
    ]
    return np.concatenate(feature_groups, axis=1, dtype=np.float32)


@dataclass(eq=False)
class _Element:
    """A parsed HTML element.

    ``start`` and ``end`` are the offsets of its start and end tags in the page's non-link text.
    ``block`` is the nearest enclosing block element, and ``unit`` the nearest that delimits a leaf.
    """

    tag: str
    bits: int
    parent: _Element | None
    block: _Element | None
    start: int
    unit: _Element | None = None
    end: int = 0
    own_text: int = 0
    holds_title: bool = False
    under_title: bool = False


class _LeafParser(HTMLParser):
    """Tracks open elements with browser-like error recovery, without building a full DOM tree."""

    def __init__(self) -> None:
        super().__init__()
        self.current = _Element("", 0, None, None, 0)
        self.current.block = self.current.parent = self.current.unit = self.current
        self.elements = [self.current]
        self.open = Counter()
        self.unseen = self.plain_chars = self.link_chars = 0
        self.pieces: list[str] = []
        self.holder: _Element | None = None
        self.blocks: list[tuple[str, _Element, float]] = []
        self.spacing: list[tuple[int, str]] = []
        self.line = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAG_SET
        if (is_block or tag in ("br", "hr")) and not self.unseen:
            self._end_block()
        if tag in markup.VOID:
            return
        if tag == "a":
            self.handle_endtag("a")
        tags_to_close = (
            ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ()))
            if is_block and not self.unseen
            else ()
        )
        while self.current.block.tag in tags_to_close:
            self.handle_endtag(self.current.block.tag)
        bits = markup.element_bits(tag, attrs)
        if bits & markup.INLINE_BOILERPLATE_MASK and not self.unseen:
            self._end_leaf()
        self.current = _Element(
            tag, bits, self.current, self.current.block, self.plain_chars
        )
        if is_block:
            self.current.block = self.current
        is_leaf_boundary = is_block or bits & markup.INLINE_BOILERPLATE_MASK
        self.current.unit = (
            self.current if is_leaf_boundary else self.current.parent.unit
        )
        self.elements.append(self.current)
        self.open[tag] += 1
        self.unseen += tag in markup.NON_TEXT_TAGS

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self.open[tag] and closed_tag != tag:
            element = self.current
            closed_tag = self.current.tag
            if element.block is element and not self.unseen:
                self._end_block()
            elif element.unit is element and not self.unseen:
                self._end_leaf()
            element.end, self.current = self.plain_chars, element.parent
            self.open[closed_tag] -= 1
            self.unseen -= closed_tag in markup.NON_TEXT_TAGS

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        self.pieces.append(data)
        if n_chars := len(data.strip()):
            in_single_element = self.holder in (None, self.current)
            self.holder = self.current if in_single_element else self.current.unit
            if self.open["a"]:
                self.link_chars += n_chars
            else:
                self.plain_chars += n_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a browser does; the base class fails on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is slow and not needed here."""
        return j

    def leaves(self) -> list[Leaf]:
        """Close any open elements and return the leaves with their layout features."""
        while self.current.tag:
            self.handle_endtag(self.current.tag)
        self._end_block()
        self.current.end = total_chars = max(self.plain_chars, 1)
        title_index = self._mark_title()
        for element in self.elements:
            # Classes such as "with-sidebar" on a page-wide wrapper don't make its content boilerplate.
            text_fraction = (element.end - element.start) / total_chars
            if text_fraction > (0.5 if element.holds_title else 0.98):
                element.bits &= ~markup.BOILERPLATE_MASK
            element.bits |= element.parent.bits
            element.under_title |= element.parent.under_title
        for text, owner, link_density in self.blocks:
            owner.block.parent.block.own_text += len(text) * (1 - link_density)

        leaves, prev_container = [], None
        for index, (text, owner, link_density) in enumerate(self.blocks):
            container = owner.block.parent.block
            fractions = (
                min(container.own_text / total_chars, 1),
                (container.end - container.start) / total_chars,
            )
            layout = (
                link_density,
                *fractions,
                container is prev_container,
                owner.under_title,
                index < title_index,
            )
            leaves.append(Leaf(text, owner.bits, layout, *self.spacing[index]))
            prev_container = container
        return leaves

    def _mark_title(self) -> int:
        """Flag the ancestors of the first non-link ``<h1>`` and return its leaf index (0 if none)."""
        for index, (_, element, link_density) in enumerate(self.blocks):
            if element.block.tag == "h1" and link_density < 1:
                element.block.parent.under_title = True
                while not element.holds_title:
                    element.holds_title, element = True, element.parent
                return index
        return 0

    def _end_block(self) -> None:
        self._end_leaf()
        self.pieces, self.line = [], self.line + 1

    def _end_leaf(self) -> None:
        if self.holder is not None:
            raw_text = "".join(self.pieces)
            text = " ".join(raw_text.split())
            self.blocks.append((text, self.holder, min(self.link_chars / len(text), 1)))
            self.spacing.append((self.line, raw_text))
            self.pieces, self.holder, self.link_chars = [], None, 0
