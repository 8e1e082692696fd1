import pytest
from pyspark.sql import types as T

DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, or (id, text) pairs; source and language repeat."""

    def make(texts, **columns):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [
            (i, t, columns.get("lang", "en"), columns.get("source", "s1"), len(t) if t is not None else None)
            for i, t in pairs
        ]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts at the edges of what the operators accept."""
    return [
        None,
        "",
        " \n\t\n ",
        "one",
        "The cat\tsat\x0bon the mat\r\nThe cat\tsat\x0bon the mat",
        "Grüße, žluťoučký 🐍 kůň! " * 5,
        "a b c d e " * 2000,
        "x" * 100_000,
        "same line\nsame line\n\nsame line",
        "the quick brown fox jumps over the lazy dog again and again and again and again",
        "the quick brown fox jumps over the lazy dog again and again and again and again",
    ]
