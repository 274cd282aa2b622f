"""Substrings and phrases against plain search, and held-out accuracy."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from grantlake.llm.language_id import detect_languages, labelled_text, language_report, phrases, suffix_automaton
from tests.llm.rows import documents


def plain_phrases(known, text):
    count, start = 1, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in known and end - start > 0:
            count += 1
            start = end - 1 if text[end - 1] in known else end
    return count


def test_phrases_equal_longest_matches():
    r = random.Random(6)
    for _ in range(200):
        known, text = ("".join(r.choices("abc", k=r.randint(0, 40))) for _ in range(2))
        assert phrases(suffix_automaton(known), text + "z" + text) == plain_phrases(known, text + "z" + text)


def test_held_out_accuracy(spark, sf_medium):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_medium}/documents.parquet").collect()}
    rows = [r for r in language_report(spark, sf_medium).collect() if r.held_out and truth[r.doc_id]]
    assert len(rows) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_documents(spark):
    sample = (("aa", "ala bala ala " * 9), ("bb", "zig zag zog " * 9))
    docs = documents(spark, [None, "", "12 --", "BALA, ala", "zag " * 1_000_000], extra="lang_pred string")
    assert [r.lang_pred for r in detect_languages(docs, sample).orderBy("doc_id").collect()] == ["und"] * 3 + ["aa", "bb"]
    assert {r.lang_pred for r in detect_languages(docs, ()).collect()} == {"und"}
    assert detect_languages(docs.where("false"), sample).count() == 0


def test_every_language_is_learned(spark):
    texts = [chr(0x4E00 + i) * 9 for i in range(100)]  # made up: each language has one letter
    docs = documents(spark, texts).withColumn("lang", F.format_string("l%02d", "doc_id"))
    found = detect_languages(docs, labelled_text(docs, F.lit(True))).collect()
    assert len(found) == 100 and all(r.lang_pred == r.lang for r in found)


def test_long_documents_are_learned_from_anywhere(spark):
    texts = ["q" * 6000 + word * 2000 for word in ("bala ", "zog ") for _ in range(40)]
    texts = [t + "a" * i for i, t in enumerate(texts)]  # made up: languages differ behind the beginning only
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("text").contains("bala"), "aa").otherwise("bb"))
    sample = labelled_text(docs, F.lit(True))
    found = detect_languages(documents(spark, ["bala bala bala", "zog zog zog"]), sample).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "bb"]
