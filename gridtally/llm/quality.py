"""Quality filtering with heuristic rules, followed by an isolation forest on text statistics."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count_if, greatest, lit

from gridtally.functions.draws import hash_fraction
from gridtally.llm.arrays import lengths_to_offsets
from gridtally.llm.batches import SLICE_ROWS, sanitize_text, with_arrow_columns
from gridtally.llm.isolation_forest import IsolationForest
from gridtally.llm.words import (
    Words,
    factorize,
    covered_word_mask,
    find_repeated_windows,
    split_words,
)
from gridtally.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Maximum allowed anomaly score when the labels are insufficient for calibration.
DEFAULT_THRESHOLD = 0.6

# Character set for each character-count statistic.
_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_punctuation": string.punctuation,
    "n_exclamations": "!?",
}
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SHORT_WORD_BYTES = 3
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_punctuation",
    "n_exclamations",
    "n_short_words",
    "n_lines",
)
# Scores are rounded to this many decimals to keep their exact histogram small.
_SCORE_DECIMALS = 4


def with_rule_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the text statistics used by the quality rules. Words are split on ASCII whitespace.

    * `n_words`, `n_short_words` (up to three bytes) and `word_chars` (code points in words).
    * `n_symbols` (any of `#*$%&|<>`), `n_exclamations` (`!?`), and the ASCII `n_capitals` and
      `n_punctuation`.
    * `n_lines` (non-blank lines) and `n_dup_lines` (those that duplicate an earlier line).
    * `n_repeat_words`: words in five-word windows that occur at least twice in the text.

    All counts are zero for null or empty text.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_arrow_columns(
        docs, _compute_text_statistics, [sanitize_text(text_column)], schema
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return each document's id, statistics, `base_failed`, `anomaly_score` and `kept`.

    A text fails the base rules if it is null, has fewer than 10 words, or over 20% of its words are
    repeats. Other texts are kept unless their anomaly score exceeds a threshold. The isolation
    forest is fitted on about `trees` * `sample_size` of them. The threshold maximises accuracy on
    `labels`, where 1 is good and 0 is bad.

    Calibration ignores null ids and null labels and uses the minimum label per id. It falls back to
    `DEFAULT_THRESHOLD` unless both classes are present. Identical texts get identical results.
    """
    raw_stats_df = with_rule_statistics(
        docs.select(id_column, text_column), text_column
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    stats_df = materialize(raw_stats_df.select(id_column, *STATISTICS)).withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    )

    passed_df = stats_df.filter(~col("base_failed"))
    forest = _fit_forest(passed_df, id_column, trees, sample_size, seed)
    scored_df = stats_df.withColumn("anomaly_score", _anomaly_score(forest))

    doc_labels = labels.groupBy(id_column).agg(
        F.min(col(label_column).cast("int")).alias("label")
    )
    labelled_df = passed_df.join(doc_labels.dropna(), id_column)
    threshold = calibrate_threshold(
        labelled_df.select(_anomaly_score(forest), col("label") > 0)
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("anomaly_score") <= threshold)
    )


def calibrate_threshold(labelled_scores: DataFrame) -> float:
    """Return the threshold that misclassifies the fewest (score, is_good) rows, highest on ties."""
    histogram = (
        labelled_scores.toDF("score", "good")
        .groupBy(F.round("score", _SCORE_DECIMALS))
        .agg(count_if("good"), count_if(~col("good")))
    )
    scores, good_counts, bad_counts = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    if not (good_counts.any() and bad_counts.any()):
        return DEFAULT_THRESHOLD
    gains = np.append(0, np.cumsum(good_counts - bad_counts))
    best_idx = np.flatnonzero(gains == gains.max())[-1]
    bin_edges = np.concatenate([[0], scores, [1]])
    return float(bin_edges[best_idx : best_idx + 2].mean())


def _build_features() -> Column:
    """Build ratio features, smoothed so that a few characters cannot make a short text an outlier.

    An isolation forest flags anything rare, even if harmless. Repeated words are therefore handled
    only by the base rule, and two duplicate lines are allowed for a header or footer.
    """
    smoothed_words = col("n_words") + 20
    smoothed_chars = col("word_chars") + 100
    return array(
        smoothed_chars / smoothed_words,
        (col("n_short_words") + 8) / smoothed_words,
        greatest(col("n_dup_lines") - 2, lit(0)) / (col("n_lines") + 5),
        *[col(name) / smoothed_chars for name in _CHARACTERS],
    )


def _fit_forest(
    stats_df: DataFrame, id_column: str, trees: int, sample_size: int, seed: int
) -> IsolationForest:
    target_rows = trees * sample_size
    sample_key = hash_fraction(seed, id_column, *STATISTICS)
    sample = (
        stats_df.select(sample_key.alias("draw"), _build_features().alias("features"))
        .filter(col("draw") * stats_df.count() < target_rows)
        .orderBy("draw")
        .limit(target_rows)
        .toArrow()
    )
    return IsolationForest.fit(_to_matrix(sample["features"]), trees, sample_size, seed)


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in batches:
            chunks = np.array_split(
                _to_matrix(features), len(features) // SLICE_ROWS + 1
            )
            yield pa.array(np.concatenate([forest.scores(chunk) for chunk in chunks]))

    return F.round(score(_build_features()), _SCORE_DECIMALS)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(list_array).to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def _compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    text_offsets = words.offsets[words.bounds]
    data = words.data.tobytes()

    def count_bytes(byte_set: bytes) -> np.ndarray:
        mask = np.frombuffer(
            data.translate(bytes(code in byte_set for code in range(256))), bool
        )
        return _count_between(mask, text_offsets)

    is_short = np.diff(words.offsets) <= _SHORT_WORD_BYTES + 1
    return {
        "n_words": words.counts(),
        "n_short_words": _count_between(is_short, words.bounds),
        "word_chars": np.diff(text_offsets)
        - words.counts()
        - count_bytes(_CONTINUATION_BYTES),
        "n_repeat_words": _count_between(_repeated_word_mask(words), words.bounds),
        **{
            name: count_bytes(characters.encode())
            for name, characters in _CHARACTERS.items()
        },
        **_count_lines(texts),
    }


def _count_between(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _repeated_word_mask(words: Words) -> np.ndarray:
    doc_indices, starts = words.windows(REPEAT_WINDOW)
    window_indices, labels = find_repeated_windows(words, starts, REPEAT_WINDOW)
    doc_window_keys = doc_indices[window_indices] * len(window_indices) + labels
    _, group_ids, group_sizes = np.unique(
        doc_window_keys, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[window_indices[group_sizes[group_ids] > 1]]
    return covered_word_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, words.bounds[-1]
    )


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    doc_indices = line_lists.value_parent_indices().to_numpy()
    has_words = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    is_duplicate = has_words.copy()
    is_duplicate[
        np.unique(doc_indices * len(lines) + factorize(lines), return_index=True)[1]
    ] = False
    bounds = lengths_to_offsets(line_lists.value_lengths().to_numpy())
    return {
        "n_lines": _count_between(has_words, bounds),
        "n_dup_lines": _count_between(is_duplicate, bounds),
    }
