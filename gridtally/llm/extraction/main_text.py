"""Train the block labeller on a sample of pages and extract the main text of every page."""

from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from gridtally.functions.draws import hash_fraction
from gridtally.llm.arrays import lengths_to_offsets, concat_ranges
from gridtally.llm.batches import sanitize_text, with_arrow_columns
from gridtally.llm.extraction.blocks import split_pages
from gridtally.llm.extraction.examples import (
    Example,
    generate_synthetic_examples,
    label_by_markup,
)
from gridtally.llm.extraction.features import (
    HASHED_COLUMNS,
    NUM_FEATURES,
    extract_block_features,
)
from gridtally.llm.extraction.lstm import Adam, SequenceLabeller

_BATCH_PAGES = 24
_LEARNING_RATE = 0.02
_FILLER_WORDS = 100_000
_MAX_TRAINING_BLOCKS = 400


def fit_block_labeller(
    pages_df: DataFrame,
    *,
    sample_pages: int = 256,
    sample_page_bytes: int = 2**18,
    composed_pages: int = 3000,
    steps: int = 600,
    seed: int = 0,
    id_column: str = "page_id",
    html_column: str = "html",
) -> SequenceLabeller:
    """Train on a deterministic, markup-labelled sample and synthetic pages built from its words.

    The sample has at most `sample_pages` pages of up to `sample_page_bytes` each. If no page is
    usable, training uses only the `composed_pages` synthetic pages.
    """
    hashed_df = pages_df.select(
        hash_fraction(seed, id_column).alias("draw"),
        sanitize_text(html_column).alias("html"),
    )
    sample_rows = (
        hashed_df.filter(col("draw") * pages_df.count() < 2 * sample_pages)
        .filter(octet_length("html").between(1, sample_page_bytes))
        .orderBy("draw", "html")
        .take(sample_pages)
    )
    real_pages = split_pages(row.html for row in sample_rows)
    words = (
        word for page in real_pages for block in page for word in block.text.split()
    )
    examples = generate_synthetic_examples(
        list(islice(words, _FILLER_WORDS)), composed_pages, seed
    )
    examples += [
        (page, label_by_markup(page))
        for page in real_pages
        if 0 < len(page) <= _MAX_TRAINING_BLOCKS
    ]
    return train_labeller(examples, steps, seed)


def extract_main_text(
    pages_df: DataFrame, labeller: SequenceLabeller, *, html_column: str = "html"
) -> DataFrame:
    """Add each page's main content as `text`, along with `n_blocks` and `n_kept_blocks`.

    Each block is classified with the whole page as context, and content blocks are joined with
    newlines. Scripts, styles, HTML comments and hidden elements produce no blocks. Null or empty
    HTML yields an empty string, and identical HTML yields identical text.
    """

    def extract_batch(html: pa.Array) -> dict:
        pages = split_pages(html.to_pylist())
        lengths = np.array([len(page) for page in pages], np.int64)
        is_content = labeller.logits(extract_block_features(pages), lengths) > 0
        masks = np.split(is_content, lengths_to_offsets(lengths)[1:-1])
        content_blocks = [
            list(compress(page, mask.tolist())) for page, mask in zip(pages, masks)
        ]
        return {
            "text": [
                "\n".join([block.text for block in blocks]) for blocks in content_blocks
            ],
            "n_blocks": lengths,
            "n_kept_blocks": [len(blocks) for blocks in content_blocks],
        }

    schema = "text string, n_blocks long, n_kept_blocks long"
    return with_arrow_columns(
        pages_df, extract_batch, [sanitize_text(html_column)], schema
    )


def train_labeller(examples: list[Example], steps: int, seed: int) -> SequenceLabeller:
    """Train a labeller on pages with manual or automatic block labels of 1, 0 or NaN."""
    rng = np.random.default_rng(seed)
    # Bucket pages by length, since a batch takes one time step per block of its longest page.
    pages, labels = zip(*sorted(examples, key=lambda example: len(example[0])))
    features = extract_block_features(pages)
    labels = np.concatenate(labels, dtype=np.float32)
    lengths = np.array([len(page) for page in pages])
    offsets = lengths_to_offsets(lengths)

    labeller = SequenceLabeller(NUM_FEATURES, rng)
    optimiser = Adam(labeller.weights)
    length_buckets = np.array_split(np.arange(len(pages)), min(len(pages), 3))
    for step in range(steps):
        batch = rng.choice(length_buckets[step % len(length_buckets)], _BATCH_PAGES)
        rows = concat_ranges(offsets[batch], lengths[batch])
        inputs = features[rows]
        # Drop hashed name and word features for about half the pages so structure is learned too.
        dropout_mask = np.repeat(rng.random(len(batch)) < 0.5, lengths[batch])
        inputs[np.ix_(dropout_mask, HASHED_COLUMNS)] = 0
        gradients = labeller.gradients(inputs, lengths[batch], labels[rows])
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return labeller
