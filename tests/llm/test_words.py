"""Hashes of words don't depend on where they lie, and memory stays near the size of a text."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from grantlake.llm.passage_dedup import Suffixes
from grantlake.llm.words import SEGMENT, Words, hash_runs


def test_equal_runs_hash_alike_across_segments():
    run = np.arange(1, SEGMENT + 50, dtype=np.uint64)
    values = np.concatenate([run, [7], run, run[:-1], [3]]).astype(np.uint64)
    starts = np.array([0, len(run) + 1, 2 * len(run) + 1, len(values)])
    ends = np.array([len(run), 2 * len(run) + 1, 3 * len(run) + 1, len(values)])
    first, second, other, empty = hash_runs(values, starts, ends)
    assert first == second != other != empty


def test_memory_of_a_long_text():
    text = pa.array([" ".join(f"word{i % 99991}" for i in range(2_000_000))])
    tracemalloc.start()
    found = Suffixes(Words(text), 35)
    assert len(found.picked()) > 0 and len(found.paths()) == 2_000_000 - 34
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15 * text.nbytes
