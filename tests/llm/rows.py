"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra: str = ""):
    """One document for each text, numbered from 0; ``extra`` adds null columns (DDL)."""
    rows = [(i, t, "en", "made-up", len(t or "")) + (None,) * bool(extra) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA + (f", {extra}" if extra else ""))
