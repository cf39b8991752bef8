"""Small made-up documents with the odd rows every corpus operator must take."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, langs: list | None = None, sources: list | None = None) -> DataFrame:
    """A documents table whose ids count from 0; ``texts`` may hold nulls."""
    rows = [
        (i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", len(t) if t is not None else None)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows, and columns with clashing names."""
    rows = [
        (1, None, None, None, None, "x", 1.0),
        (None, "No id here, but a text.", "en", "a", 23, None, None),
        (2, "", "en", "a", 0, "x", 2.0),
        (3, " \n\t ", "de", "b", 4, "x", 2.0),
        (4, "1234 5678 !!!", "de", "b", 13, "x", 2.0),
        (5, "one two three four five six seven eight " * 20_000, "en", "b", 800_000, "x", 2.0),
        (6, "repeated row", "en", "c", 12, "x", 2.0),
        (6, "repeated row", "en", "c", 12, "x", 2.0),
        (7, "Ünïcödé — 漢字 🎉 text", "fr", "c", 20, "x", 2.0),
        (7, "the same id with another text", "fr", "c", 29, "x", 2.0),
    ]
    return spark.createDataFrame(rows, SCHEMA + ", text_key string, score double")
