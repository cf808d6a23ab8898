"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word n-grams, so identical windows have the same
minimiser. Adjacent windows usually share one too. Each such run of windows (a super-k-mer) is
shuffled as one string to its minimiser's bucket. This shuffles about 3x the input text, compared
with 13x for individual windows. Each bucket then sorts its windows and compares them exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    desc,
    octet_length,
    when,
)

from gridtally.functions.draws import hash_fraction
from gridtally.llm.arrays import splitmix64, lengths_to_offsets, window_hashes
from gridtally.llm.batches import (
    broadcast_model,
    configure_for_texts,
    slice_batches,
    sanitize_text,
    with_arrow_columns,
)
from gridtally.llm.groups import join_annotations
from gridtally.llm.words import (
    SPACE,
    Words,
    binary_array,
    get_string_buffers,
    factorize,
    covered_word_mask,
    find_repeated_windows,
    get_spaced_buffers,
    split_words,
    normalise_separators,
)

_PHRASE_WORDS = 3
_SAMPLE_FRACTION = 1 / 32
_MIN_BUCKETS = 32
_BUCKETS_PER_TASK, _MOST_TASKS = 4, 100_000
# Caps the size of the broadcast list. The list only reduces bucket skew and never affects results.
_MAX_HEAVY_MINIMISERS = 500_000
# A task buffers this many bytes of runs before compressing them into one block per bucket.
_PACKING_BYTES = 16 * 2**20
# More buckets mean fewer runs per block. A shared dictionary lets even a single run compress.
_DICTIONARY_BYTES, _DICTIONARY_TEXTS = 2**16, 128

# Source location of a run. A `settled` run is a known duplicate and is shuffled without its text.
_ORIGIN_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("settled", "?"),
    ]
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 13,
    bucket_bytes: int = 6 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, and the first document containing a passage keeps all its own
    occurrences. In the output, words are separated by the whitespace character that originally
    followed each. Adds `n_words` and `n_removed`. A task sorts about `bucket_bytes` of text at a
    time.

    Null text becomes an empty string. Rows with a null id take no part in matching. Rows that
    share an id are processed independently and are not deduplicated against each other.
    """
    spark = configure_for_texts(docs.sparkSession)
    # The version distinguishes different texts that share an id.
    join_keys = {"id": col(id_column).cast("long"), "version": F.hash(text_column)}
    texts = docs.filter(col(id_column).isNotNull()).select(
        *[value.alias(name) for name, value in join_keys.items()],
        sanitize_text(text_column).alias("text"),
    )
    partitioner = _build_partitioner(texts, window, bucket_bytes)
    partitioner_bc = broadcast_model(spark, partitioner)
    dictionary = _train_dictionary(texts, partitioner)
    n_partitions = min(partitioner.buckets // _BUCKETS_PER_TASK, _MOST_TASKS)
    n_partitions = max(
        n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partition_runs(batches, partitioner_bc.value, dictionary)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_duplicate_ranges(
            _decompress_runs(batches, dictionary), window, 2 * bucket_bytes
        )

    # A document's duplicate ranges never overlap, so dropping shared bounds merges adjacent ranges.
    starts = collect_set("start")
    stops = collect_set("stop")
    duplicate_ranges = (
        texts.mapInArrow(partition_runs, "bucket int, packed binary")
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_duplicates, "id long, version int, start int, stop int")
        .groupBy(*join_keys)
        .agg(
            array_except(starts, stops).alias("starts"),
            array_except(stops, starts).alias("stops"),
        )
    )

    def remove_duplicates(text: pa.Array, starts: pa.Array, stops: pa.Array) -> dict:
        cleaned, n_words, n_removed = _remove_windows(text, starts, stops, window)
        return {text_column: cleaned, "n_words": n_words, "n_removed": n_removed}

    annotated, ranges_column = join_annotations(docs, duplicate_ranges, join_keys)
    inputs = [
        sanitize_text(text_column),
        col(ranges_column)["starts"],
        col(ranges_column)["stops"],
    ]
    schema = f"`{text_column}` string, n_words long, n_removed long"
    return with_arrow_columns(annotated, remove_duplicates, inputs, schema).drop(
        ranges_column
    )


@dataclass(frozen=True)
class WindowPartitioner:
    """Assigns identical windows to the same bucket, regardless of where they occur."""

    window: int
    buckets: int
    heavy: np.ndarray
    """Sorted minimisers that would skew a bucket. Their windows are partitioned by window hash."""

    def runs(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each super-k-mer's text index, first word index, window count and partition key."""
        text_idx, starts = words.windows(self.window)
        hashes = words.hashes()
        ngram_size = min(_PHRASE_WORDS, self.window)
        keys = window_hashes(hashes, ngram_size)
        for _ in range(self.window - ngram_size):
            keys = np.minimum(keys[:-1], keys[1:])
        keys = keys[starts]
        if len(self.heavy):
            is_heavy = (
                self.heavy.take(np.searchsorted(self.heavy, keys), mode="clip") == keys
            )
            keys[is_heavy] = window_hashes(hashes, self.window)[starts[is_heavy]]

        is_run_start = np.ones(len(keys), bool)
        is_run_start[1:] = (keys[1:] != keys[:-1]) | (text_idx[1:] != text_idx[:-1])
        run_starts = np.flatnonzero(is_run_start)
        return (
            text_idx[run_starts],
            starts[run_starts],
            np.diff(run_starts, append=len(keys)),
            keys[run_starts],
        )

    def address(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the bucket, origin and text of each super-k-mer in a batch of documents."""
        words = split_words(batch["text"])
        text_idx, starts, n_windows, keys = self.runs(words)
        origins = np.zeros(len(keys), _ORIGIN_DTYPE)
        origins["id"] = batch["id"].to_numpy()[text_idx]
        origins["version"] = batch["version"].to_numpy()[text_idx]
        origins["start"], origins["windows"] = (
            starts - words.bounds[text_idx],
            n_windows,
        )
        buckets = (splitmix64(keys) % self.buckets).astype(np.int32)
        return buckets, origins, words.phrases(starts, n_windows + self.window - 1)


def _build_partitioner(
    texts: DataFrame, window: int, bucket_bytes: int
) -> WindowPartitioner:
    """Derive the bucket count from the total text size and detect heavy minimisers in a sample."""
    base_partitioner = WindowPartitioner(window, 1, np.zeros(0, np.uint64))
    windows_per_run = (max(window - _PHRASE_WORDS, 0) + 2) / 2
    amplification = 1 + (window - 1) / windows_per_run

    def estimate_loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Estimate shuffle bytes per key. The null key holds the total across all keys."""
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            _, starts, n_windows, keys = base_partitioner.runs(words)
            sizes = (
                words.offsets[starts + n_windows + window - 1] - words.offsets[starts]
            )
            keys = pa.concat_arrays(
                [pa.array(keys.view(np.int64)), pa.nulls(1, pa.int64())]
            )
            loads = np.append(
                sizes / _SAMPLE_FRACTION, amplification * pc.sum(batch["size"]).as_py()
            )
            yield pa.record_batch({"key": keys, "load": loads})

    sampled_text = when(
        hash_fraction(0, "id") < _SAMPLE_FRACTION, col("text")
    ).otherwise("")
    loads = (
        texts.select(octet_length("text").alias("size"), sampled_text.alias("text"))
        .mapInArrow(estimate_loads, "key long, load double")
        .groupBy("key")
        .agg(F.sum("load").alias("load"))
        .filter(col("key").isNull() | (col("load") > bucket_bytes / 8))
        .orderBy(col("key").isNotNull(), desc("load"))
        .take(_MAX_HEAVY_MINIMISERS)
    )
    total_bytes = sum(load for key, load in loads if key is None)
    heavy_keys = np.array([key for key, _ in loads if key is not None], np.int64).view(
        np.uint64
    )
    return WindowPartitioner(
        window, max(int(total_bytes // bucket_bytes), _MIN_BUCKETS), np.sort(heavy_keys)
    )


def _train_dictionary(texts: DataFrame, partitioner: WindowPartitioner) -> bytes:
    """Train a zstd dictionary on sample runs. Returns empty bytes if the sample is too small."""
    rows = texts.filter(octet_length("text") <= _DICTIONARY_BYTES).take(
        _DICTIONARY_TEXTS
    )
    if not rows:
        return b""
    _, origins, run_texts = partitioner.address(
        pa.RecordBatch.from_pylist([row.asDict() for row in rows])
    )
    samples = [
        _parcel(origins[i : i + 1], run) for i, run in enumerate(run_texts.to_pylist())
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _partition_runs(
    batches: Iterator[pa.RecordBatch], partitioner: WindowPartitioner, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )
    buffered_runs, buffered_bytes = [], 0
    for batch in slice_batches(batches):
        buffered_runs.append(partitioner.address(batch))
        buffered_bytes += sum(array.nbytes for array in buffered_runs[-1])
        if buffered_bytes >= _PACKING_BYTES:
            yield _compress_runs(buffered_runs, compressor)
            buffered_runs, buffered_bytes = [], 0
    if buffered_runs:
        yield _compress_runs(buffered_runs, compressor)


def _compress_runs(
    buffered_runs: list[tuple], compressor: zstandard.ZstdCompressor
) -> pa.RecordBatch:
    """Compress runs into one block per bucket, omitting the text of known duplicates."""
    buckets, origins, run_texts = zip(*buffered_runs)
    buckets, origins = np.concatenate(buckets), np.concatenate(origins)
    run_texts = pa.concat_arrays(run_texts)
    origins["settled"] = is_duplicate = _has_earlier_duplicate(
        factorize(run_texts), origins["id"]
    )
    # Known duplicates can go to any bucket, so spread them over the buckets in use to avoid skew.
    used_buckets = buckets[~is_duplicate]
    hashes = splitmix64(origins["id"][is_duplicate], origins["start"][is_duplicate])
    buckets[is_duplicate] = used_buckets[hashes % max(len(used_buckets), 1)]

    order = np.argsort(buckets, kind="stable")
    origins = origins[order]
    data, offsets = get_string_buffers(
        run_texts.take(pa.array(order, mask=is_duplicate[order]))
    )
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    blocks = [
        compressor.compress(
            _parcel(origins[start:stop], data[offsets[start] : offsets[stop]])
        )
        for start, stop in pairwise(lengths_to_offsets(counts).tolist())
    ]
    return pa.record_batch(
        {"bucket": bucket_ids, "packed": pa.array(blocks, pa.binary())}
    )


def _parcel(origins: np.ndarray, text_bytes: bytes | np.ndarray) -> bytes:
    return b"".join([len(origins).to_bytes(4), origins.tobytes(), text_bytes])


def _decompress_runs(
    batches: Iterator[pa.RecordBatch], dictionary: bytes
) -> Iterator[tuple[bytes, bytes]]:
    """Decompress each block and yield its serialised origins and text."""
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for batch in batches:
        for block in map(decompressor.decompress, batch["packed"].to_pylist()):
            text_offset = 4 + int.from_bytes(block[:4]) * _ORIGIN_DTYPE.itemsize
            yield block[4:text_offset], block[text_offset:]


def _find_duplicate_ranges(
    blocks: Iterator[tuple[bytes, bytes]], window: int, max_buffer_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the window ranges in one bucket that also occur in a document with a smaller id.

    Buffered runs are deduplicated whenever they exceed `max_buffer_bytes`, which limits memory use
    when many tasks send the same passage.
    """
    origin_buffer = bytearray()
    text_buffer = bytearray()
    for origin_bytes, text_bytes in blocks:
        origin_buffer += origin_bytes
        text_buffer += text_bytes
        if len(origin_buffer) + len(text_buffer) > max_buffer_bytes:
            duplicate_runs, origins, words = _deduplicate_runs(
                origin_buffer, text_buffer, window
            )
            yield _to_range_batch(duplicate_runs, 0, duplicate_runs["windows"])
            origin_buffer = bytearray(origins.tobytes())
            text_buffer = bytearray(words.data.tobytes())
            max_buffer_bytes = max(
                max_buffer_bytes, 2 * (len(origin_buffer) + len(text_buffer))
            )
    duplicate_runs, origins, words = _deduplicate_runs(
        origin_buffer, text_buffer, window
    )
    yield _to_range_batch(duplicate_runs, 0, duplicate_runs["windows"])

    run_idx, starts = words.windows(window)
    window_idx, labels = find_repeated_windows(words, starts, window)
    duplicate_idx = window_idx[
        _has_earlier_duplicate(labels, origins["id"][run_idx[window_idx]])
    ]
    run_idx, offsets = (
        run_idx[duplicate_idx],
        starts[duplicate_idx] - words.bounds[run_idx[duplicate_idx]],
    )
    range_starts = np.flatnonzero(
        (np.diff(run_idx, prepend=-1) != 0) | (np.diff(duplicate_idx, prepend=-1) != 1)
    )
    yield _to_range_batch(
        origins[run_idx[range_starts]],
        offsets[range_starts],
        np.diff(range_starts, append=len(duplicate_idx)),
    )


def _deduplicate_runs(
    origin_buffer: bytearray, text_buffer: bytearray, window: int
) -> tuple[np.ndarray, np.ndarray, Words]:
    """Return the origins of fully duplicated runs, then the origins and words of the other runs."""
    origins = np.frombuffer(origin_buffer, _ORIGIN_DTYPE)
    known_duplicates = origins[origins["settled"]]
    origins = origins[~origins["settled"]]
    lengths = origins["windows"] + window - 1
    run_texts = Words.from_spaced(
        np.frombuffer(text_buffer, np.uint8), lengths_to_offsets(lengths)
    ).texts()
    is_duplicate = _has_earlier_duplicate(factorize(run_texts), origins["id"])
    remaining_words = Words.from_spaced(
        get_string_buffers(run_texts.filter(~is_duplicate))[0],
        lengths_to_offsets(lengths[~is_duplicate]),
    )
    return (
        np.concatenate([known_duplicates, origins[is_duplicate]]),
        origins[~is_duplicate],
        remaining_words,
    )


def _has_earlier_duplicate(labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose label also occurs with a smaller id."""
    min_ids = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, labels, np.ascontiguousarray(ids))
    return ids > min_ids[labels]


def _to_range_batch(
    origins: np.ndarray, offsets: np.ndarray | int, count: np.ndarray
) -> pa.RecordBatch:
    starts = (origins["start"] + offsets).astype(np.int32)
    columns = {name: np.ascontiguousarray(origins[name]) for name in ("id", "version")}
    return pa.record_batch(
        {**columns, "start": starts, "stop": (starts + count).astype(np.int32)}
    )


def _remove_windows(
    texts: pa.Array, starts: pa.Array, stops: pa.Array, window: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Remove the window ranges and return each cleaned text with total and removed word counts."""
    original, text_offsets = get_spaced_buffers(texts)
    normalised, word_ends = normalise_separators(original)
    bounds = np.searchsorted(word_ends, text_offsets)

    def to_batch_indices(positions: pa.Array) -> np.ndarray:
        counts = positions.value_lengths().fill_null(0).to_numpy()
        return positions.flatten().to_numpy() + np.repeat(bounds[:-1], counts)

    keep_word = ~covered_word_mask(
        to_batch_indices(starts), to_batch_indices(stops) + window - 1, len(word_ends)
    )
    keep_byte = normalised != SPACE
    keep_byte[word_ends] = True
    word_offsets = Words.from_spaced(normalised[keep_byte], bounds).offsets
    data, offsets = get_string_buffers(
        binary_array(original[keep_byte], word_offsets).filter(keep_word)
    )
    cleaned_bounds = lengths_to_offsets(keep_word)[bounds]
    cleaned_texts = binary_array(data, offsets[cleaned_bounds]).cast(pa.string())
    return (
        pc.ascii_rtrim_whitespace(cleaned_texts),
        np.diff(bounds),
        np.diff(bounds - cleaned_bounds),
    )
