"""Split an HTML page into leaf text blocks, in linear time even for malformed markup."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from html import unescape
from typing import NamedTuple

from gridtally.llm.extraction.markup import (
    ANY_CUE,
    HEADINGS,
    HIDDEN,
    LINK,
    TAG_BITS,
    path_change,
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_PADDED_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_MAX_CARD_BLOCKS = 4

# Elements that have no content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": frozenset(TAG_BITS) - {"br", "button", "option", "select"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}


@dataclass(slots=True, eq=False)
class Box:
    """A block-level element and the index range of the text blocks it contains."""

    tag: str
    parent: "Box | None"
    depth: int
    start: int
    stop: float = float("inf")
    prose: int = 0
    """Number of non-link characters in this box's own text and that of its direct children."""
    named: "Box | None" = None
    """The nearest box (self or ancestor) with a semantic cue in its tag or attributes."""

    def holds(self, block_index: int) -> bool:
        return self.start <= block_index < self.stop


class Block(NamedTuple):
    """A run of text that no block-level element interrupts."""

    text: str
    path: int
    linked_share: float
    box: Box
    shared_depth: int
    """Depth of the lowest common ancestor of this block and the previous one."""


def split_pages(pages: Iterable[str]) -> list[list[Block]]:
    """Return each page's visible blocks, with HTML entities decoded and whitespace collapsed."""
    cached_path_change = cache(path_change)
    return [_BlockSplitter(cached_path_change).split(html) for html in pages]


def find_block_groups(page: list[Block]) -> list[Box]:
    """Return the innermost box each block shares with another, skipping single-block wrappers."""
    groups = []
    for block in page:
        box = block.box
        while box.parent and min(box.stop, len(page)) - box.start == 1:
            box = box.parent
        groups.append(box)
    return groups


def is_card(group: Box, page: list[Block]) -> bool:
    """Return whether a box looks like a teaser card: a few blocks led by a linked heading."""
    first = page[group.start]
    size = min(group.stop, len(page)) - group.start
    return (
        size <= _MAX_CARD_BLOCKS
        and first.box.tag in HEADINGS
        and first.linked_share > 0.5
    )


class _BlockSplitter:
    def __init__(self, path_change_fn: Callable[[str, str], tuple[int, int]]):
        self._describe = path_change_fn
        self._blocks: list[Block] = []
        self._box = Box("", None, 0, 0)
        self._tags = [""]
        self._paths = [0]
        self._open = defaultdict(int)
        self._leaves: list[tuple[str, int, int]] = []
        self._shared_depth = 0

    def split(self, html: str) -> list[Block]:
        parts = [*_MARKUP.split(html.removeprefix("\ufeff")), None, None, None]
        for text, tag, attributes in zip(parts[::4], parts[2::4], parts[3::4]):
            if text and not self._paths[-1] & HIDDEN:
                self._add_leaf(text)
            if not tag:
                continue
            tag = tag.lower()
            if tag[0] != "/":
                self._start(tag, attributes)
            elif self._open[tag[1:]]:
                self._end(tag[1:])
        self._finish_block()
        return self._blocks

    def _add_leaf(self, text: str) -> None:
        if "&" in text:
            text = unescape(_PADDED_REFERENCE.sub(r"&#\1", text))
        if self._leaves or not text.isspace():
            self._leaves.append((text, len(self._paths), self._paths[-1]))

    def _start(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._box.tag, ()):
            self._end(self._box.tag)
        if tag in TAG_BITS:
            self._finish_block()
        if tag in _VOID_TAGS or (
            tag not in TAG_BITS and tag != "a" and attributes.endswith("/")
        ):
            return
        keep_mask, added_bits = self._describe(tag, attributes)
        self._tags.append(tag)
        self._paths.append(self._paths[-1] & keep_mask | added_bits)
        self._open[tag] += 1
        if tag in TAG_BITS:
            box = Box(tag, self._box, self._box.depth + 1, len(self._blocks))
            box.named = box if added_bits & ANY_CUE else self._box.named
            self._box = box

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._tags.pop()
            self._paths.pop()
            self._open[closed_tag] -= 1
            if closed_tag in TAG_BITS:
                self._finish_block()
                self._box.stop, self._box = len(self._blocks), self._box.parent
                self._shared_depth = min(self._shared_depth, self._box.depth)

    def _finish_block(self) -> None:
        if not self._leaves:
            return
        texts, depths, paths = zip(*self._leaves)
        self._leaves = []
        raw_text, box = "".join(texts), self._box
        if text := " ".join(raw_text.split()):
            link_density = sum(
                len(leaf) for leaf, path in zip(texts, paths) if path & LINK
            ) / len(raw_text)
            path = paths[depths.index(min(depths))]
            self._blocks.append(
                Block(text, path, link_density, box, self._shared_depth)
            )
            self._shared_depth = box.depth
            prose_chars = int(len(text) * (1 - link_density))
            box.prose += prose_chars
            if box.parent:
                box.parent.prose += prose_chars
