"""Language identification that models each document as a mixture of languages.

A word's likelihood under a language is computed from its byte n-grams. Expectation-maximisation
(EM) estimates the mixture weights for a set of languages, and languages are added greedily while
the log-likelihood gain exceeds a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from gridtally.functions.draws import hash_fraction
from gridtally.llm.arrays import lengths_to_offsets, slice_by_budget
from gridtally.llm.batches import (
    SLICE_BYTES,
    broadcast_model,
    configure_for_texts,
    slice_batches,
    sanitize_text,
    with_arrow_columns,
)
from gridtally.llm.words import SPACE, Words, split_normalised_words

UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes 0.5 MB per language.
MOST_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
# Fraction of each language's probability mass spread uniformly to cover unseen n-grams.
_SMOOTHING = 0.01
# Exponent applied to counts so that one repetitive text cannot dominate its language.
_DAMPING = 0.75
# Maximum log-likelihood penalty, in nats, that a single word can apply to a language.
_WORD_EVIDENCE = 8.0
_EM_STEPS = 10


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against a uniform background, per language and n-gram bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def word_log_likelihoods(self, words: Words) -> np.ndarray:
        """Return word scores with one row per language and a final all-zero background row."""
        scores = np.zeros((len(self.languages) + 1, words.bounds[-1]), np.float32)
        for chunk, buckets in _iter_ngram_chunks(words):
            starts = words.offsets[chunk] - words.offsets[chunk.start]
            for row, ratios in zip(scores, self.log_ratios):
                row[chunk] = np.add.reduceat(ratios.take(buckets).mean(axis=0), starts)
        return scores


def fit_language_model(
    labelled_df: DataFrame,
    *,
    documents_per_language: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model from per-language n-gram counts over a deterministic sample of full texts.

    Languages with more than `documents_per_language` rows are downsampled to about that many. Rows
    with a null label or no letters are ignored, and duplicate rows are counted each time. If there
    are no usable rows, the model has no languages.
    """
    configure_for_texts(labelled_df.sparkSession)
    training_df = labelled_df.filter(col(language_column).isNotNull()).select(
        col(language_column).cast("string").alias("language"),
        sanitize_text(text_column).alias("text"),
        hash_fraction(0, id_column).alias("draw"),
    )
    doc_counts = training_df.groupBy("language").count().take(MOST_LANGUAGES + 1)
    if len(doc_counts) > MOST_LANGUAGES:
        raise ValueError(
            f"{language_column} holds more than {MOST_LANGUAGES} languages."
        )

    doc_count_map = create_map(*[lit(value) for row in doc_counts for value in row])
    doc_count = doc_count_map.cast("map<string, long>")[col("language")]
    ngram_table = (
        training_df.filter(col("draw") * doc_count < documents_per_language)
        .mapInArrow(_count_ngrams, "language string, bucket long, count long")
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = ngram_table["language"].unique().sort()
    counts = np.zeros((len(languages), _BUCKETS))
    lang_idx = pc.index_in(ngram_table["language"], languages).to_numpy()
    counts[lang_idx, ngram_table["bucket"].to_numpy()] = (
        ngram_table["count"].to_numpy() ** _DAMPING
    )
    ratios = (1 - _SMOOTHING) * counts / counts.mean(axis=1, keepdims=True) + _SMOOTHING
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(ratios).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 3.0,
    text_column: str = "text",
) -> DataFrame:
    """Add language prediction columns, based only on each document's full text.

    * `languages`: the detected languages and their shares of the words, in descending order. The
      shares sum to 1 minus the fraction of the text that matches no language in the model.
    * `lang_pred`, `score`: the dominant known language and its share. Ties are broken by
      likelihood, then alphabetically.

    A language is added if it improves the log-likelihood by more than `penalty` * ln(words + 1)
    nats. The prediction is `und` with score 0 if the text is null or has no letters, or if the
    model has no languages.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return with_arrow_columns(
        docs,
        lambda texts: _identify_batch(texts, model_broadcast.value, penalty),
        [sanitize_text(text_column)],
        "lang_pred string, score double, languages array<struct<lang: string, share: double>>",
    )


def infer_mixtures(
    log_likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's components by penalised likelihood and fit their weights with EM.

    `log_likelihoods` has one row per component and one column per word. `counts` holds each
    document's word count, which must be positive. Returns the mixture weights and each document's
    single-component log-likelihoods.
    """
    relative_ll = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), -_WORD_EVIDENCE
    )
    component_ll = _sum_per_document(relative_ll, counts)
    likelihoods = np.exp(relative_ll)

    doc_idx = np.arange(len(counts))
    selected = component_ll.argmax(axis=0)[None]
    best_ll = component_ll.max(axis=0)
    weights = np.zeros(component_ll.shape)
    weights[selected, doc_idx] = 1
    mixture_probs = np.take_along_axis(
        likelihoods, np.repeat(selected, counts, axis=1), axis=0
    )[0]

    while len(doc_idx) and len(selected) < len(component_ll):
        # Try the component with the largest gain over the words where it beats the current mixture.
        gains = _sum_per_document(
            np.log(np.maximum(likelihoods / mixture_probs, 1)), counts
        )
        np.put_along_axis(gains, selected, -1, axis=0)
        selected = np.vstack([selected, gains.argmax(axis=0)])
        candidates = np.take_along_axis(
            likelihoods, np.repeat(selected, counts, axis=1), axis=0
        )
        new_weights, mixture_probs = _run_em(candidates, counts)

        new_ll = _sum_per_document(np.log(mixture_probs), counts)
        improved = new_ll - best_ll > penalty * np.log(counts + 1)
        word_mask = np.repeat(improved, counts)
        doc_idx = doc_idx[improved]
        counts = counts[improved]
        best_ll = new_ll[improved]
        selected = selected[:, improved]
        likelihoods = likelihoods.compress(word_mask, axis=1)
        mixture_probs = mixture_probs[word_mask]
        weights[selected, doc_idx] = new_weights[:, improved]
    return weights, component_ll


def _run_em(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from uniform weights and return the final weights and per-word mixture likelihoods."""
    joint = likelihoods
    for _ in range(_EM_STEPS):
        weights = _sum_per_document(joint / joint.sum(axis=0), counts) / counts.astype(
            np.float32
        )
        joint = likelihoods * np.repeat(weights, counts, axis=1)
    return weights, joint.sum(axis=0)


def _sum_per_document(word_values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(word_values, lengths_to_offsets(counts)[:-1], axis=-1)


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> dict:
    words = split_normalised_words(texts, keep_digits=False)
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    counts = words.counts()
    n_languages = len(model.languages)
    weights, component_ll = np.zeros((2, n_languages + 1, len(texts)))
    weights[:, counts > 0], component_ll[:, counts > 0] = infer_mixtures(
        model.word_log_likelihoods(words), counts[counts > 0], penalty
    )

    # Reuse the background row for "undetermined", which only wins for texts without letters.
    weights[n_languages], component_ll[n_languages] = 0, np.where(
        has_letters, -np.inf, np.inf
    )
    weights = np.minimum(weights * has_letters, 1).round(4).T
    ranking = np.lexsort((-component_ll.T, -weights))
    weights = np.take_along_axis(weights, ranking, axis=1)
    labels = pa.array([*model.languages, UNDETERMINED])
    is_present = weights > 0
    language_structs = pa.StructArray.from_arrays(
        [labels.take(ranking[is_present]), weights[is_present]], ["lang", "share"]
    )
    return {
        "lang_pred": labels.take(ranking[:, 0]),
        "score": weights[:, 0],
        "languages": pa.ListArray.from_arrays(
            lengths_to_offsets(is_present.sum(axis=1)), language_structs
        ),
    }


def _iter_ngram_chunks(words: Words) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield word slices and their n-gram buckets in chunks, to bound memory on very long texts."""
    for chunk in slice_by_budget(np.diff(words.offsets), SLICE_BYTES):
        yield chunk, _ngram_buckets(
            words.data[words.offsets[chunk.start] : words.offsets[chunk.stop]]
        )


def _ngram_buckets(data: np.ndarray) -> np.ndarray:
    """Return the hash bucket of the n-gram ending at each byte, with one row per length from 2 up.

    An n-gram may include the spaces around its word but never extends into another word.
    """
    byte_values = data.astype(np.uint32)
    in_word = byte_values[:-1] != SPACE
    buckets = np.empty((_MAX_NGRAM_LENGTH - 1, len(byte_values)), np.intp)
    ngrams = byte_values
    for length, row in enumerate(buckets, start=2):
        context = (ngrams[:-1] * in_word) << 8
        ngrams = byte_values.copy()
        ngrams[1:] |= context
        row[:] = (ngrams * np.uint32(0x9E3779B1 + 2**20 * length)) >> (
            32 - _BUCKET_BITS
        )
    return buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for language in batch["language"].unique():
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["language"], language))]
            ):
                for _, buckets in _iter_ngram_chunks(
                    split_normalised_words(chunk["text"], keep_digits=False)
                ):
                    counts[language.as_py()] += np.bincount(
                        buckets.ravel(), minlength=_BUCKETS
                    )
    for language, bucket_counts in counts.items():
        seen = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(seen)),
                "bucket": seen,
                "count": bucket_counts[seen],
            }
        )
