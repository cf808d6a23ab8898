"""Build the model's feature vector for each block: tag path, hashed words and shape features."""

from collections import Counter

import numpy as np
import pyarrow as pa

from gridtally.llm.arrays import row_indices
from gridtally.llm.extraction.blocks import Block, Box, find_block_groups, is_card
from gridtally.llm.extraction.markup import NAME_BITS, PATH_BITS
from gridtally.llm.words import split_words

_WORD_BUCKETS = 64
_NUM_SHAPE_FEATURES = 16
_PATH_BYTES = (PATH_BITS + 7) // 8
# Elements treated as containers rather than paragraphs, even when they contain text directly.
_CONTAINER_TAGS = frozenset({"", "article", "body", "div", "main", "section", "td"})

NUM_FEATURES = PATH_BITS + _WORD_BUCKETS + _NUM_SHAPE_FEATURES
HASHED_COLUMNS = np.r_[NAME_BITS, PATH_BITS : PATH_BITS + _WORD_BUCKETS]


def extract_block_features(pages: list[list[Block]]) -> np.ndarray:
    """Return a feature matrix with one row per block, concatenated across pages."""
    blocks = [block for page in pages for block in page]
    paths = b"".join([block.path.to_bytes(_PATH_BYTES, "little") for block in blocks])
    paths = np.frombuffer(paths, np.uint8).reshape(-1, _PATH_BYTES)
    feature_groups = [
        np.unpackbits(paths, axis=1, count=PATH_BITS, bitorder="little"),
        _hashed_term_frequencies([block.text for block in blocks]),
        np.array([shape for page in pages for shape in _shapes(page)]).reshape(
            -1, _NUM_SHAPE_FEATURES
        ),
    ]
    return np.concatenate(feature_groups, axis=1, dtype=np.float32)


def _hashed_term_frequencies(texts: list[str]) -> np.ndarray:
    """Return the fraction of each text's words in each hash bucket."""
    words = split_words(pa.array(texts, pa.string()))
    counts = words.counts()
    rows = row_indices(words.counts())
    flat_indices = rows * _WORD_BUCKETS + (words.hashes() % _WORD_BUCKETS).astype(
        np.int64
    )
    frequencies = np.bincount(
        flat_indices, 1 / counts[rows], len(texts) * _WORD_BUCKETS
    )
    return frequencies.reshape(-1, _WORD_BUCKETS)


def _shapes(page: list[Block]) -> list[tuple]:
    """Return each block's length, link density, depth changes and relation to the main prose."""
    if not page:
        return []
    containers = [_get_container(block.box) for block in page]
    main_container = max(containers, key=lambda box: box.prose)
    h1_containers = [
        box for block, box in zip(page, containers) if block.box.tag == "h1"
    ]
    title_container = max(
        h1_containers, key=lambda box: box.prose, default=main_container
    )
    groups = find_block_groups(page)
    group_prose_chars = Counter()
    for block, group in zip(page, groups):
        group_prose_chars[group] += len(block.text) * (1 - block.linked_share)
    max_group_prose_chars = max(group_prose_chars.values())
    cards = {group for group in group_prose_chars if is_card(group, page)}
    h1_indices = [i for i, block in enumerate(page) if block.box.tag == "h1"]
    title_index = max(
        h1_indices or range(len(page)), key=lambda i: group_prose_chars[groups[i]]
    )

    features = []
    prev_depth = 0
    prev_container = None
    prev_group = None
    for i, (text, _, link_density, box, shared_depth) in enumerate(page):
        container, group = containers[i], groups[i]
        features.append(
            (
                len(text) / (len(text) + 20),
                len(text) / (len(text) + 200),
                link_density,
                text[-1] in ".!?",
                min(prev_depth - shared_depth, 4) / 2,
                min(box.depth - shared_depth, 4) / 2,
                container is prev_container,
                container is main_container,
                container.prose / (main_container.prose + 1),
                main_container.holds(i),
                title_container.holds(i),
                group is prev_group,
                group is groups[title_index],
                group_prose_chars[group] / (max_group_prose_chars + 1),
                group in cards,
                box.named is None or box.named.holds(title_index),
            )
        )
        prev_depth = box.depth
        prev_container = container
        prev_group = group
    return features


def _get_container(box: Box) -> Box:
    return box if box.tag in _CONTAINER_TAGS else box.parent
