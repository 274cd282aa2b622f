"""Repeated passages against a brute-force search."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from grantlake.llm.passage_dedup import drop_repeated_passages
from tests.llm.rows import documents


def brute_force(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        out.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


def texts_with_repeats(size, seed):
    """Random words over a small vocabulary, with passages copied inside and between texts."""
    r = random.Random(seed)
    word = lambda: r.choice(["a", "b", "é", "long-word", "Ab", "ab", "x"])
    texts = []
    for _ in range(60):
        parts = [word() for _ in range(r.randint(0, 6 * size))]
        for _ in range(r.randint(0, 2)):
            if texts and (other := (r.choice(texts) or "").split()):
                start = r.randrange(len(other))
                parts[r.randint(0, len(parts)) :] = other[start : start + r.randint(1, 3 * size)]
        texts.append(r.choice([" ", "\n", " \t "]).join(parts))
    return [*texts, None, "", "   ", texts[3], texts[3], "z " * (3 * size), "z " * (size - 1), "  " + "q " * size]


@pytest.mark.parametrize("size, crowded", [(35, 4096), (6, 4096), (7, 0)])
def test_equals_brute_force(spark, size, crowded):
    texts = texts_with_repeats(size, seed=size)
    docs = documents(spark, texts, extra="n_words string").repartition(5)
    rows = {r.doc_id: r for r in drop_repeated_passages(docs, window=size, crowded_blocks=crowded).collect()}
    assert [(rows[i].text, rows[i].n_words, rows[i].n_removed) for i in range(len(texts))] == brute_force(texts, size)
    assert all(sum(s.end - s.first for s in r.repeats) == r.n_removed for r in rows.values())


def test_empty_table(spark):
    assert drop_repeated_passages(documents(spark, ["a"]).where("false")).count() == 0
