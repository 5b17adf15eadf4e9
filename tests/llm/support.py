"""Helpers for building synthetic test corpora. No text here comes from a real document."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi zo é ña ßu".split()


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    sentences = (generate_text(rng, rng.randint(3, 12)) for _ in range(num_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_with_ids(spark, enumerate(texts))


def create_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.select("*", *(lit("theirs").alias(name) for name in (*names, "a.b c")))


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def compute_component_ids(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    labels = list(range(num_nodes))
    previous_labels = None
    while labels != previous_labels:
        previous_labels = labels.copy()
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
