"""Common lines against plain SQL, and the sharded hash index on its own."""

from __future__ import annotations

import numpy as np
import pytest

from grantlake.llm.line_dedup import (
    COMMON_LINE_REPORT_SQL,
    ENTRY,
    LineIndex,
    MinimalPerfectHash,
    common_line_report,
    drop_common_lines,
)
from tests.llm.rows import documents
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_minimal_perfect_hash_gives_every_key_its_own_slot(n):
    keys = np.random.default_rng(n).integers(0, 2**64, n, dtype=np.uint64)
    hashed = MinimalPerfectHash(keys)
    assert hashed.size == n
    assert sorted(hashed.slots(keys)) == list(range(n))


def test_index_counts_documents_and_rejects_unknown_lines():
    entries = np.array([(7, 1, 3), (9, 2, 1), (7, 1, 4)], dtype=ENTRY)
    asked = np.array([(7, 1, 0), (9, 2, 0), (9, 3, 0), (12345, 6, 0)], dtype=ENTRY)
    assert LineIndex(entries).probe(asked).tolist() == [7, 1, 0, 0]


def test_report_equals_sql(spark, sf_medium):
    assert assert_same_rows(common_line_report(spark, sf_medium), COMMON_LINE_REPORT_SQL, sf_medium) > 0


def test_odd_rows(spark):
    long = "x" * 6_000_000
    texts = [f"own {i}\n \tShared LINE\r\n\n" for i in range(3)] + [None, "", "shared line\nshared line", long, "É\né"]
    docs = documents(spark, texts, extra="N_LINES string")
    rows = {r.doc_id: r for r in drop_common_lines(docs, min_documents=4).collect()}
    assert [c for c in rows[0].asDict()] == ["doc_id", "text", "lang", "source", "n_chars", "n_lines", "n_dropped"]
    assert [(rows[i].text, rows[i].n_lines, rows[i].n_dropped) for i in (0, 3, 4, 5, 7)] == [
        ("own 0\n\n", 4, 1), ("", 1, 0), ("", 1, 0), ("", 2, 2), ("É\né", 2, 0),
    ]
    assert rows[6].text == long
    assert drop_common_lines(docs.where("doc_id < 0")).count() == 0


def test_a_line_counts_once_in_a_document(spark):
    rows = drop_common_lines(documents(spark, ["a\na\na", "a"]), min_documents=3).collect()
    assert {r.n_dropped for r in rows} == {0}
