"""Detect documents that contain a benchmark item, verbatim or lightly edited.

Each document is scanned with sliding windows of roughly an item's length. Windows whose SimHash is
close to the item's become candidates, which are verified by exact weighted Jaccard similarity over
word shingles. Similarity is computed both for a passage of the item's length and for one realigned
to account for inserted or deleted words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from gridtally.llm.arrays import (
    splitmix64,
    slice_by_budget,
    concat_ranges,
    ragged_indices,
    window_hashes,
)
from gridtally.llm.batches import configure_for_texts, slice_batches, sanitize_text
from gridtally.llm.groups import join_annotations
from gridtally.llm.simhash import HammingIndex, WindowFingerprints
from gridtally.llm.words import (
    MAX_BAGS,
    Words,
    split_normalised_words,
    shingle_bags,
    expand_weighted_tokens,
)
from gridtally.operators.sets import union_all
from gridtally.scratch import materialize

# A window's stride is its width divided by this value, and the next window size is one stride
# wider. This bounds the work per word regardless of the number of distinct item lengths.
_STRIDE_DIVISOR = 8
_MATCH_SCHEMA = "id long, version long, item_id long, similarity double"


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria: SimHash Hamming radius, shingle size and Jaccard similarity threshold."""

    radius: int = 7
    shingle_words: int = 5
    threshold: float = 0.8


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    block_bytes: int = 4 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Add `contaminated`, the sorted `item_ids` found in the text, and their maximum `similarity`.

    Case, punctuation and whitespace are ignored. Verbatim copies are always found, at any offset.
    The corpus is not shuffled: the benchmark is sized and broadcast in blocks of about
    `block_bytes`, with one corpus scan per block.

    Uncontaminated texts, including null and empty ones, get no item ids and a similarity of 0.
    Items without words never match. An item with a null id flags the document but is omitted from
    `item_ids`. Each row of `docs` is evaluated on its own text, even with a null or duplicate id.
    """
    configure_for_texts(docs.sparkSession)
    join_keys = {"id": col(id_column).cast("long"), "version": xxhash64(text_column)}
    texts = docs.select(
        *[value.alias(name) for name, value in join_keys.items()],
        sanitize_text(text_column).alias("text"),
    )
    items = benchmark.select(
        col(item_id_column).cast("long").alias("item_id"),
        sanitize_text(item_text_column).alias("text"),
    ).distinct()

    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    item_block = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    matches = union_all(
        _search(texts, items.filter(item_block == block).toArrow(), config)
        for block in range(num_blocks)
    )
    matches_by_doc = matches.groupBy(*join_keys).agg(
        array_sort(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )

    annotated, match_column = join_annotations(docs, matches_by_doc, join_keys)
    output_columns = {
        "contaminated": col(match_column).isNotNull(),
        "item_ids": coalesce(col(match_column)["item_ids"], array()),
        "similarity": coalesce(col(match_column)["similarity"], lit(0.0)),
    }
    return annotated.withColumns(output_columns).drop(match_column)


def window_shape(item_length: int) -> tuple[int, int]:
    """Return the sliding window width and stride for an item of `item_length` words.

    Uses the largest width that guarantees one window lies entirely within any copy of the item.
    """
    width = stride = 1
    while True:
        next_width = width + stride
        next_stride = max(next_width // _STRIDE_DIVISOR, 1)
        if next_width + next_stride - 1 > item_length:
            return width, stride
        width, stride = next_width, next_stride


class ItemIndex:
    """A SimHash index of all windows in the benchmark items, grouped by window shape."""

    def __init__(self, texts: pa.Array, config: MatchConfig):
        words = split_normalised_words(texts)
        self._matching = config
        self._hashes = words.hashes()
        self._bounds = words.bounds
        self._lengths = words.counts()
        self._widest = int(self._lengths.max(initial=1))
        fingerprints = WindowFingerprints(self._hashes, self._widest)

        items_by_shape = {}
        for item in np.flatnonzero(self._lengths):
            items_by_shape.setdefault(window_shape(self._lengths[item]), []).append(
                item
            )
        self._shapes = []
        for (width, stride), shape_items in items_by_shape.items():
            rows, offsets = ragged_indices(self._lengths[shape_items] - width + 1)
            items = np.array(shape_items)[rows]
            starts = self._bounds[items] + offsets
            index = HammingIndex(fingerprints.at(starts, width), config.radius)
            self._shapes.append((width, stride, index, items, offsets))

    def matches(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of text indices, item indices and similarities for verified matches."""
        hashes = words.hashes()
        for texts, items, starts in self._candidates(words, hashes):
            for chunk in slice_by_budget(self._lengths[items], MAX_BAGS):
                text_idx, item_idx = texts[chunk], items[chunk]
                bounds = words.bounds[text_idx], words.bounds[text_idx + 1]
                similarity = self._verify(item_idx, hashes, starts[chunk], *bounds)
                is_match = similarity >= self._matching.threshold
                yield text_idx[is_match], item_idx[is_match], similarity[is_match]

    def _candidates(self, words: Words, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidates as stacked rows of text indices, item indices and start word offsets."""
        fingerprints = WindowFingerprints(hashes, self._widest)
        for width, stride, index, items, offsets in self._shapes:
            texts, starts = words.windows(width, stride)
            for probe, entry in index.search(fingerprints.at(starts, width)):
                candidates = np.stack(
                    [texts[probe], items[entry], starts[probe] - offsets[entry]]
                )
                yield np.unique(candidates, axis=1)

    def _verify(
        self,
        items: np.ndarray,
        hashes: np.ndarray,
        starts: np.ndarray,
        text_starts: np.ndarray,
        text_stops: np.ndarray,
    ) -> np.ndarray:
        """Return the higher of each candidate's item-length and realigned passage similarities."""
        lengths = np.minimum(self._lengths[items], text_stops - text_starts)
        starts = np.clip(starts, text_starts, text_stops - lengths)
        similarity = self._similarity(
            items, hashes[concat_ranges(starts, lengths)], lengths
        )

        partial_matches = np.flatnonzero((similarity > 0) & (similarity < 1))
        if len(partial_matches):
            # A passage that is any longer than this cannot reach the threshold.
            margin = (
                np.ceil(lengths / self._matching.threshold).astype(np.int64) - lengths
            )
            low = np.maximum(starts - margin, text_starts)[partial_matches]
            high = np.minimum(starts + lengths + margin, text_stops)[partial_matches]
            starts, lengths = self._shared_spans(
                items[partial_matches], hashes, low, high
            )
            realigned_similarity = self._similarity(
                items[partial_matches], hashes[concat_ranges(starts, lengths)], lengths
            )
            similarity[partial_matches] = np.maximum(
                similarity[partial_matches], realigned_similarity
            )
        return similarity

    def _shared_spans(
        self,
        items: np.ndarray,
        hashes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's start and length, trimmed to its first and last shared shingle."""
        width = self._matching.shingle_words
        pairs, positions, keys = _positional_shingles(hashes, starts, stops, width)
        item_keys = _positional_shingles(
            self._hashes, self._bounds[items], self._bounds[items + 1], width
        )[2]
        is_shared = np.isin(keys, item_keys)
        span_starts = stops.copy()
        span_stops = starts.copy()
        np.minimum.at(span_starts, pairs[is_shared], positions[is_shared])
        np.maximum.at(span_stops, pairs[is_shared], positions[is_shared] + width)
        return span_starts, np.maximum(span_stops - span_starts, 0)

    def _similarity(
        self, items: np.ndarray, hashes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity between each passage and its item."""
        width = self._matching.shingle_words
        item_lengths = self._lengths[items]
        item_hashes = self._hashes[concat_ranges(self._bounds[items], item_lengths)]
        pairs, tokens = expand_weighted_tokens(shingle_bags(hashes, lengths, width))
        item_pairs, item_tokens = expand_weighted_tokens(
            shingle_bags(item_hashes, item_lengths, width)
        )
        is_shared = np.isin(
            splitmix64(tokens, pairs),
            splitmix64(item_tokens, item_pairs),
            assume_unique=True,
        )
        intersection = np.bincount(pairs[is_shared], minlength=len(items))
        total_sizes = np.bincount(pairs, minlength=len(items)) + np.bincount(item_pairs)
        return intersection / (total_sizes - intersection)


def _positional_shingles(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's passage index, start position and passage-scoped hash key."""
    passages, positions = ragged_indices(stops - starts)
    positions += starts[passages]
    valid_idx = np.flatnonzero(positions + width <= stops[passages])
    keys = splitmix64(
        window_hashes(hashes[positions], width)[valid_idx], passages[valid_idx]
    )
    return passages[valid_idx], positions[valid_idx], keys


def _search(texts: DataFrame, items: pa.Table, config: MatchConfig) -> DataFrame:
    """Broadcast one block of items, materialize its matches, then destroy the broadcast."""
    items_broadcast = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_texts = (
            column.combine_chunks() for column in items_broadcast.value.columns
        )
        index = ItemIndex(item_texts, config)
        for batch in slice_batches(batches):
            for text_idx, item_idx, similarity in index.matches(
                split_normalised_words(batch["text"])
            ):
                match_batch = batch.select(["id", "version"]).take(text_idx)
                match_batch = match_batch.append_column(
                    "item_id", item_ids.take(item_idx)
                )
                yield match_batch.append_column("similarity", pa.array(similarity))

    matches = materialize(texts.mapInArrow(search_partition, _MATCH_SCHEMA))
    items_broadcast.destroy()
    return matches
