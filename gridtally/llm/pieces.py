"""SentencePiece encoding with seeded BPE dropout, and lossless decoding.

BPE keeps a priority queue of adjacent symbol pairs that form a piece and merges the best pair
first, breaking ties by leftmost position. With dropout, a dequeued pair may be skipped, producing
alternative segmentations of the same text; see Provilkov, Emelianenko and Voita, "BPE-Dropout"
(2020). Dropout is decided by a hash of the seed, document id, position and piece, so segmentation
is deterministic across task retries and partitionings.
"""

import heapq
import re
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from gridtally.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    slice_by_budget,
    concat_ranges,
    ragged_indices,
)
from gridtally.llm.batches import (
    SLICE_BYTES,
    broadcast_model,
    sanitize_text,
    with_arrow_columns,
)
from gridtally.llm.words import binary_array, get_string_buffers

_SPACE_MARK = "▁"
_CODE_POINTS = 0x110000
_UNKNOWN = -1
# Spans up to these widths use vectorised merging, with each span's queue as one matrix column.
_POSITION_BITS = 6
_WIDTHS = (8, 16, 2**_POSITION_BITS)
_NO_MERGE = 2**30


class PieceVocabulary:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        piece_ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        probe = "A  ﬁ\n"
        if not all(map(model.is_byte, self.byte_ids.tolist())) or (
            model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
        ):
            raise ValueError(f"{model_file} cannot encode every text without loss.")

        piece_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in piece_ids
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in piece_ids]
        )
        self.character_ids = np.full(_CODE_POINTS, _UNKNOWN, np.int32)
        for piece, piece_id in piece_to_id.items():
            if len(piece) == 1:
                self.character_ids[ord(piece)] = piece_id

        merges = [
            (piece_to_id[piece[:split]], piece_to_id[piece[split:]], piece_id)
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        ]
        left_ids, right_ids, merged_ids = np.array(merges).reshape(-1, 3).T
        self._pairs = pd.Index(self._pair_keys(left_ids, right_ids))
        self._results = np.append(merged_ids, _UNKNOWN).astype(np.int32)
        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in piece_ids], return_inverse=True
        )[1]
        self.priorities = np.append(ranks << _POSITION_BITS, _NO_MERGE).astype(np.int32)
        self.splits_at_words = not any(
            re.search("[^ ] ", piece) for piece in piece_to_id
        )

    def merged(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's merged piece id, or -1 (priority `_NO_MERGE`) if it cannot merge."""
        return self._results[
            self._pairs.get_indexer(self._pair_keys(left_ids, right_ids))
        ]

    @cached_property
    def merge_table(self) -> dict[tuple[int, int], int]:
        """Mapping of (left id, right id) to merged piece id; the scalar counterpart of `merged`."""
        left_ids, right_ids = np.divmod(self._pairs.to_numpy(), len(self.spellings) + 1)
        return dict(
            zip(zip(left_ids.tolist(), right_ids.tolist()), self._results.tolist())
        )

    def _pair_keys(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) * (len(self.spellings) + 1) + right_ids


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    *,
    dropout: float = 0.1,
    seed: int = 0,
    verify: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each full text into a `token_ids` column. Use a different `seed` for each epoch.

    Without dropout, the output matches SentencePiece, except that U+2581 is encoded as bytes
    instead of being treated as a space. Empty text gives an empty list, and null text gives null.
    Rows with the same document id (including null) and text get the same segmentation.

    With `verify`, the same task also decodes the ids and adds `lossless`, which indicates whether
    the round trip reproduced the text.
    """
    vocab_broadcast = broadcast_model(docs.sparkSession, vocabulary)

    def encode(texts: pa.Array, keys: pa.Array, null_mask: pa.Array) -> dict:
        ids, offsets = _encode(texts, keys.to_numpy(), vocab_broadcast.value, dropout)
        results = {"token_ids": pa.ListArray.from_arrays(offsets, ids, mask=null_mask)}
        if verify:
            decoded = _decode(
                results["token_ids"], vocab_broadcast.value.spellings
            ).fill_null(b"")
            results["lossless"] = pc.equal(decoded, texts.cast(pa.binary()))
        return results

    key = xxhash64(lit(seed), col(id_column).cast("long"))
    inputs = [sanitize_text(text_column), key, col(text_column).isNull()]
    schema = (
        "token_ids array<int>, lossless boolean" if verify else "token_ids array<int>"
    )
    return with_arrow_columns(docs, encode, inputs, schema)


def decode_pieces(
    df: DataFrame,
    vocabulary: PieceVocabulary,
    *,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each list of token ids into `text_column`. A null list decodes to null.

    Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes, which the encoder
    never produces, are replaced with U+FFFD.
    """
    piece_bytes_broadcast = df.sparkSession.sparkContext.broadcast(vocabulary.spellings)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, piece_bytes_broadcast.value)

    return df.withColumn(
        text_column, make_valid_utf8(decode(ids_column).cast("string"))
    )


def is_merge_dropped(
    position_keys: np.ndarray, piece_ids: np.ndarray, dropout: float
) -> np.ndarray:
    """Return a mask of the merges skipped by dropout, based on position key and piece id."""
    return splitmix64(position_keys, piece_ids) >> np.uint64(32) < round(
        dropout * 2**32
    )


class _SymbolList:
    """A doubly linked list of symbols, each stored at the index of its first character in `ids`."""

    def __init__(
        self, ids: np.ndarray, keys: np.ndarray, model: PieceVocabulary, dropout: float
    ):
        self.ids = ids
        self.alive = np.ones(len(ids), bool)
        self._keys = keys
        self._model = model
        self._dropout = dropout
        self._next = np.arange(len(ids)) + 1
        self._previous = np.arange(len(ids)) - 1
        self._offers = np.append(model.merged(ids[:-1], ids[1:]), np.int32(_UNKNOWN))

    def merge(self, boundaries: np.ndarray) -> None:
        """Apply BPE merges within each span between consecutive boundaries."""
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
            spans = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_in_step(starts[spans], lengths[spans], width)
        for span in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._merge_by_heap(int(boundaries[span]), int(boundaries[span + 1]))

    def _merge_in_step(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge short spans in a vectorised loop, dequeuing each span's best pair per iteration."""
        priorities = self._model.priorities
        n_spans = len(starts)
        stops = starts + lengths
        columns, positions = ragged_indices(lengths - 1)
        queue = np.full(width * n_spans, _NO_MERGE, np.int32)

        def enqueue(column: np.ndarray, left: np.ndarray) -> None:
            position = left - starts[column]
            queue[position * n_spans + column] = (
                priorities[self._offers[left]] + position
            )

        enqueue(columns, starts[columns] + positions)
        while True:
            best = queue.reshape(width, n_spans).min(axis=0)
            column = np.flatnonzero(best < _NO_MERGE)
            if not len(column):
                return
            position = (best[column] & (2**_POSITION_BITS - 1)).astype(np.int64)
            queue[position * n_spans + column] = _NO_MERGE
            left = starts[column] + position
            accepted = np.flatnonzero(
                ~is_merge_dropped(self._keys[left], self._offers[left], self._dropout)
            )
            column, left = column[accepted], left[accepted]

            right = self._next[left]
            queue[(right - starts[column]) * n_spans + column] = _NO_MERGE
            self.ids[left], self.alive[right] = self._offers[left], False
            self._next[left] = successor = self._next[right]
            with_next = np.flatnonzero(successor < stops[column])
            with_prev = np.flatnonzero(left > starts[column])
            self._previous[successor[with_next]] = left[with_next]

            pair_left = np.concatenate(
                [left[with_next], self._previous[left[with_prev]]]
            )
            pair_right = self._next[pair_left]
            self._offers[pair_left] = self._model.merged(
                self.ids[pair_left], self.ids[pair_right]
            )
            enqueue(np.concatenate([column[with_next], column[with_prev]]), pair_left)

    def _merge_by_heap(self, start: int, stop: int) -> None:
        """Merge one long span using a heap, since rescanning the whole queue would be quadratic."""
        queue = []

        def get_merged_id(left: int) -> int | None:
            if (
                left >= start
                and self.alive[left]
                and (right := self._next[left]) < stop
            ):
                return self._model.merge_table.get((self.ids[left], self.ids[right]))
            return None

        def enqueue(left: int) -> None:
            if (piece_id := get_merged_id(left)) is not None:
                heapq.heappush(
                    queue, (int(self._model.priorities[piece_id]), left, piece_id)
                )

        for left in range(start, stop):
            enqueue(left)
        while queue:
            _, left, piece_id = heapq.heappop(queue)
            if get_merged_id(left) != piece_id or is_merge_dropped(
                self._keys[[left]], piece_id, self._dropout
            ):
                continue
            right = self._next[left]
            self.ids[left], self.alive[right] = piece_id, False
            self._next[left] = successor = self._next[right]
            if successor < stop:
                self._previous[successor] = left
            enqueue(int(self._previous[left]))
            enqueue(left)


def _encode(
    texts: pa.Array, keys: np.ndarray, model: PieceVocabulary, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts into a flat array of token ids and per-text offsets."""
    prefixed = [text and f" {text}" for text in texts.to_pylist()]
    text_lengths = np.array([len(text) for text in prefixed], np.int64)
    code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), np.uint32)
    ids = model.character_ids[code_points]
    text_offsets = lengths_to_offsets(text_lengths)
    is_unknown = ids == _UNKNOWN
    is_active = np.ones(len(ids), bool)

    # Pieces never cross text boundaries, unknown characters or, in most models, word starts.
    is_boundary = np.append(is_unknown, True) | np.append(True, is_unknown)
    is_boundary[text_offsets] = True
    if model.splits_at_words:
        is_space = code_points == ord(" ")
        is_boundary[1:-1] |= is_space[1:] > is_space[:-1]
    boundaries = np.flatnonzero(is_boundary)

    # Splitting at these boundaries lets even very long texts be merged in bounded-size chunks.
    for chunk in slice_by_budget(np.diff(boundaries), SLICE_BYTES):
        start = boundaries[chunk.start]
        stop = boundaries[chunk.stop]
        counts = np.diff(np.clip(text_offsets, start, stop))
        positions = concat_ranges(np.maximum(start - text_offsets[:-1], 0), counts)
        symbols = _SymbolList(
            ids[start:stop],
            splitmix64(np.repeat(keys, counts), positions),
            model,
            dropout,
        )
        symbols.merge(boundaries[chunk.start : chunk.stop + 1] - start)
        is_active[start:stop] = symbols.alive

    positions = np.flatnonzero(is_active)
    fallback_chars = code_points[is_unknown]
    token_counts = np.ones(len(positions), np.int64)
    token_counts[is_unknown[positions]] = (
        np.searchsorted([0x80, 0x800, 0x10000], fallback_chars, "right") + 1
    )
    ids = np.repeat(ids[positions], token_counts)
    utf8 = np.frombuffer(
        fallback_chars.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[ids == _UNKNOWN] = model.byte_ids[utf8]
    return (
        ids,
        lengths_to_offsets(token_counts)[np.searchsorted(positions, text_offsets)],
    )


def _decode(id_lists: pa.Array, piece_bytes: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes, stripping the leading space added by the encoder."""
    ids = id_lists.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(piece_bytes)))
    data, offsets = get_string_buffers(
        piece_bytes.take(pc.if_else(in_vocab, ids, None))
    )
    decoded = binary_array(
        data, offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0))]
    )
    texts = pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, b""),
        decoded,
    )
    return pc.if_else(id_lists.is_valid(), texts, None).cast(pa.binary())
