"""Vectorised tokenisation, sliding windows and shingling for batches of texts."""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from gridtally.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    ragged_indices,
    window_hashes,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The text index and shingle hash are packed into one 64-bit key, so a single sort groups by both.
_SHINGLE_BITS = np.uint64(48)
MAX_BAGS = 2**16


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored in one contiguous buffer."""

    data: np.ndarray
    """UTF-8 bytes, with a single space after each word."""
    offsets: np.ndarray
    """Start offset of each word in `data`, followed by the length of `data`."""
    bounds: np.ndarray
    """Index of each text's first word, followed by the total word count."""

    @classmethod
    def from_spaced(cls, data: np.ndarray, bounds: np.ndarray) -> "Words":
        return cls(data, np.append(0, np.flatnonzero(data == SPACE) + 1), bounds)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def texts(self) -> pa.Array:
        return binary_array(self.data, self.offsets[self.bounds])

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each span of consecutive words as one string. Spans may overlap."""
        words = binary_array(self.data, self.offsets)
        data, offsets = get_string_buffers(words.take(concat_ranges(starts, lengths)))
        return binary_array(data, offsets[lengths_to_offsets(lengths)])

    def windows(self, width: int, stride: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every window that fits within one text."""
        text_ids, positions = ragged_indices(
            np.maximum((self.counts() - width) // stride + 1, 0)
        )
        return text_ids, self.bounds[text_ids] + positions * stride

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets) - 1
        hashes = splitmix64(
            chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )

        long_words = np.flatnonzero(lengths > 8)
        rows, positions = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[rows]
        byte_offsets = 8 * (positions + 1)
        remaining = lengths[word_idx] - byte_offsets
        tails = (
            chunks[starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        np.add.at(hashes, word_idx, splitmix64(splitmix64(tails, remaining)))
        return hashes


class Bags(NamedTuple):
    """Weighted sets (multisets), with one entry per distinct element of a bag, sorted by bag."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View the bytes between consecutive offsets as an Arrow array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of an Arrow string array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values, assigning one integer code to each distinct value."""
    return values.dictionary_encode().indices.to_numpy()


def get_spaced_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `get_string_buffers`, but append a space to each text."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return get_string_buffers(pc.binary_join_element_wise(texts, empty, space))


def normalise_separators(
    data: np.ndarray, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Replace separators with spaces and return the bytes and each word's exclusive end offset."""
    table = bytes.maketrans(separators, b" " * len(separators))
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    is_space = data == SPACE
    return data, np.flatnonzero(is_space[1:] > is_space[:-1]) + 1


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts at runs of ASCII separators, leaving the words unchanged."""
    data, text_offsets = get_spaced_buffers(texts)
    data, ends = normalise_separators(data, separators)
    keep_mask = data != SPACE
    keep_mask[ends] = True
    return Words.from_spaced(data[keep_mask], np.searchsorted(ends, text_offsets))


def split_normalised_words(texts: pa.Array, keep_digits: bool = True) -> Words:
    """Lowercase texts and split on anything but letters, marks and (optionally) digits."""
    word_chars = string.ascii_lowercase + string.digits * keep_digits
    separator_pattern = (
        r"[^\x00-\x7f\pL\pM\pN]" if keep_digits else r"[^\x00-\x7f\pL\pM]"
    )
    lowered = pc.replace_substring_regex(pc.utf8_lower(texts), separator_pattern, " ")
    return split_words(
        lowered, bytes(code for code in range(128) if chr(code) not in word_chars)
    )


def find_repeated_windows(
    words: Words, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate duplicate windows and return their indices in `starts` and their labels.

    Sorting by hash filters out the many unique windows. The rest are compared word by word, so two
    windows share a label if and only if they are identical, regardless of hash collisions.
    """
    token_ids = factorize(binary_array(words.data, words.offsets))
    hashes = window_hashes(splitmix64(token_ids), width)[starts]
    order = np.argsort(hashes)
    ties = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_candidate = np.zeros(len(starts), bool)
    is_candidate[order[ties]] = is_candidate[order[ties + 1]] = True
    candidate_idx = np.flatnonzero(is_candidate)
    if not len(candidate_idx):
        return candidate_idx, candidate_idx
    rows = sliding_window_view(token_ids, width)[starts[candidate_idx]]
    row_offsets = np.arange(len(rows) + 1) * rows.strides[0]
    return candidate_idx, factorize(
        binary_array(rows.view(np.uint8).ravel(), row_offsets)
    )


def covered_word_mask(starts: np.ndarray, stops: np.ndarray, total: int) -> np.ndarray:
    """Return a boolean mask of the words covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=total + 1) - np.bincount(
        stops, minlength=total + 1
    )
    return np.cumsum(deltas[:total]) > 0


def shingle_bags(hashes: np.ndarray, counts: np.ndarray, width: int) -> Bags:
    """Build frequency-weighted bags of word shingles for at most `MAX_BAGS` texts.

    `hashes` holds the concatenated word hashes. A text shorter than `width` is a single shingle.
    """
    bounds = lengths_to_offsets(counts)
    text_ids, positions = ragged_indices(np.maximum(counts - width + 1, 0))
    text_ids, shingles = [text_ids], [
        window_hashes(hashes, width)[bounds[text_ids] + positions]
    ]
    for count in np.unique(counts[(counts > 0) & (counts < width)]):
        short_ids = np.flatnonzero(counts == count)
        text_ids.append(short_ids)
        shingles.append(
            window_hashes(
                hashes[concat_ranges(bounds[short_ids], counts[short_ids])], count
            )[::count]
        )

    mask = (np.uint64(1) << _SHINGLE_BITS) - np.uint64(1)
    keys = np.concatenate(text_ids).astype(np.uint64) << _SHINGLE_BITS
    keys, weights = np.unique(
        keys | (np.concatenate(shingles) & mask), return_counts=True
    )
    return Bags((keys >> _SHINGLE_BITS).astype(np.int64), keys & mask, weights)


def expand_weighted_tokens(bags: Bags) -> tuple[np.ndarray, np.ndarray]:
    """Expand each unit of weight into a distinct token and return the bag indices and tokens.

    The Jaccard similarity of two bags' tokens equals the weighted Jaccard similarity of the bags.
    """
    entry_idx, occurrence_idx = ragged_indices(bags.weights)
    return bags.owners[entry_idx], splitmix64(bags.elements[entry_idx], occurrence_idx)
