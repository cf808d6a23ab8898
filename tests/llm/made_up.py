"""Synthetic test documents, including edge cases."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    id version content finding computed lines site place line size root first salt bucket digest
    tokens others host path rule score label draw original payload n_words kept similarity class_id
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 34 -- !!",
    "a\x00b a\x00 a",
    "no break here \x85 \x1c 漢字 🙂 e\u0301",
    "ha " * 300,
    "x" * 70_000,
    "line\n\nline\r\nline\n",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, texts: list) -> DataFrame:
    """Build a DataFrame with up to 3 partitions from texts (IDs from 0) or (id, text) pairs."""
    return spark.createDataFrame(
        assign_text_ids(texts), "doc_id long, text string"
    ).coalesce(3)


def assign_text_ids(texts: list) -> list[tuple]:
    return [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def collect_sorted(rows: DataFrame | list, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples with nulls last, regardless of column types."""
    rows = rows.select(*columns).collect() if columns else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
