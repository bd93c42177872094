"""Rows made up for tests: missing and empty texts, ties, repeated rows and a column that clashes."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def documents(spark, texts, start=0, **columns):
    """One document for each text; ``columns`` gives lists for lang or source."""
    rows = [(start + i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["web"] * len(texts))[i],
             len(t or ""), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
