"""Remove passages that occur more than once, wherever they start.

Every word of the corpus starts a suffix.  Two suffixes with their first 35
words in common are two copies of a passage; in a suffix tree they hang below
one internal node of that depth.  One tree for a large corpus fits no machine,
so suffixes are split by *prefix*: suffixes with the same first words go to the
same group, and each group builds its own subtree.

1. *Survey.*  A prefix that occurs once leads to no repeat.  Of the word groups
   half a window long, each window picks the one with the smallest hash; equal
   windows pick equal ones.  About one word in ten is picked, and only those are
   counted.  Windows whose pick occurs once are done.
2. *Subtrees.*  The other suffixes are dealt out by their first 18 words, or, where
   the survey found the passage in very many blocks, by a longer prefix of all 35
   words, so that each group fits into memory.  A suffix travels as its path: one hash for each edge of the
   tree above depth 35.  Sorting the paths gives the tree's leaves in order; the
   depth of the node between two neighbours is the length of their common path.
3. *Removal.*  Words below a node of full depth with two or more leaves are
   covered by a repeat.  Overlapping repeats merge into maximal ones.

Blocks of documents ask about their distinct windows only (see ``blocks``), so a
text copied into a third of the corpus is not gathered copy by copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import blocks as B
from grantlake.llm.words import Words, hash_runs, mix

#: A prefix found in more blocks than this is split by a longer one.
CROWDED_BLOCKS = 4096

PICK = np.dtype("<u8")
#: ``prefix``: hash of the first edge (half the window); ``rest``: of the edge below it.
PATH = np.dtype([("prefix", "<u8"), ("rest", "<u4")])
#: The lowest bit of a hash is free for a flag.
FLAG = np.uint64(1)


def _sliding(values: np.ndarray, size: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` over each ``size`` values from an index on, in log(size) steps."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        ahead = np.full_like(out, fill)
        ahead[: len(out) - step] = out[step:]
        out, width = pick(out, ahead), width + step
    return out


class Suffixes:
    """The suffixes of a block that are at least ``size`` words long."""

    def __init__(self, words: Words, size: int):
        self.edge, self.size, self.words = (size + 1) // 2, size, words
        self.at = words.windows(size)
        n, at = len(words), words.windows(self.edge)
        self.grams = np.full(n, 2**64 - 1, dtype=np.uint64)
        self.grams[at] = hash_runs(words.hashes, at, at + self.edge) & ~FLAG

    def picks(self) -> np.ndarray:
        """For each suffix, the smallest hash among the word groups in its first ``size`` words."""
        return _sliding(self.grams, self.size - self.edge + 1, np.minimum, 2**64 - 1)[self.at]

    def picked(self) -> np.ndarray:
        """The hash of every word group that some suffix picks, once for each place."""
        reach = self.size - self.edge + 1
        lowest = np.zeros(len(self.words) + reach - 1, dtype=np.uint64)
        lowest[self.at + reach - 1] = self.picks()
        # A place is picked if a window around it has no smaller hash.
        return self.grams[_sliding(lowest, reach, np.maximum, 0)[: len(self.words)] == self.grams]

    def paths(self, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        at = self.at[chosen]
        out = np.empty(len(at), dtype=PATH)
        out["prefix"] = self.grams[at]
        out["rest"] = hash_runs(self.words.hashes, at + self.edge, at + self.size) >> np.uint64(32)
        return out


def path_hash(paths: np.ndarray) -> np.ndarray:
    return mix((paths["prefix"] & ~FLAG) ^ mix(paths["rest"].astype(np.uint64)))


def repeated_picks(picks: np.ndarray, crowded_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Which picks occur at two or more places; flagged in the answer if found in very many blocks."""
    _, group, blocks = np.unique(picks & ~FLAG, return_inverse=True, return_counts=True)
    twice = np.zeros(len(blocks), dtype=bool)
    twice[group[picks & FLAG == 1]] = True
    mask = (twice | (blocks > 1))[group]
    return mask, (picks & ~FLAG | (blocks > crowded_blocks)[group].astype(np.uint64))[mask]


def deep_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaves below internal nodes of full depth, and the hashes of their paths.

    Leaves lie in the order of their paths.  Neighbours that share both edges
    meet in a node of full depth.  A leaf flagged by its block stands for several.
    """
    prefix = paths["prefix"] & ~FLAG
    order = np.lexsort((paths["rest"], prefix))
    prefix, rest = prefix[order], paths["rest"][order]
    same = (prefix[1:] == prefix[:-1]) & (rest[1:] == rest[:-1])
    group = np.concatenate([[0], np.cumsum(~same)])[: len(paths)]
    leaves = np.bincount(group)
    leaves[group[(paths["prefix"] & FLAG)[order] == 1]] += 1
    mask = np.zeros(len(paths), dtype=bool)
    mask[order] = leaves[group] > 1
    return mask, path_hash(paths[mask])


def _contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), dtype=bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)] == values


def _without(words: Words, covered: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The texts without the covered words, single-spaced; the number of covered words; their runs."""
    kept = np.flatnonzero(~covered)
    text = np.searchsorted(words.first, kept, side="right") - 1
    data, inside = words.data.copy(), np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[words.starts[kept]] += 1
    inside[words.ends[kept]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    # White space follows a kept word that is not its text's last: one byte of it becomes the space.
    followed = text[1:] == text[:-1]
    gaps = words.ends[kept[:-1][followed]]
    data[gaps], inside[gaps] = 0x20, True
    lengths = words.ends[kept] - words.starts[kept]
    lengths[:-1] += followed
    sizes = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(kept, words.first)]
    texts = pa.Array.from_buffers(
        pa.large_string(), len(sizes) - 1, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[inside])]
    )
    bounds = np.zeros(len(covered) + 1, dtype=bool)
    bounds[words.first] = True
    begins = np.flatnonzero(covered & (bounds[:-1] | ~np.concatenate([[False], covered[:-1]])))
    stops = np.flatnonzero(covered & (bounds[1:] | ~np.concatenate([covered[1:], [False]]))) + 1
    runs = np.searchsorted(begins, words.first)
    base = words.first[np.searchsorted(words.first, begins, side="right") - 1]
    spans = pa.ListArray.from_arrays(
        pa.array(runs, pa.int32()),
        pa.StructArray.from_arrays([pa.array(begins - base, pa.int64()), pa.array(stops - base, pa.int64())], ["first", "end"]),
    )
    removed = np.concatenate([[0], np.cumsum(covered)])[words.first]
    return texts.cast(pa.string()), pa.array(np.diff(removed), pa.int64()), spans


def drop_repeated_passages(
    docs: DataFrame, text: str = "text", window: int = 35, crowded_blocks: int = CROWDED_BLOCKS
) -> DataFrame:
    """``docs`` without the words covered by ``window`` words that also start anywhere else.

    All occurrences go, the first too, in the same document or another one;
    occurrences may overlap.  What repeats is judged on the texts as given.  The
    kept words are joined by one space.  Adds ``n_words`` (before),
    ``n_removed`` and ``repeats`` (the removed runs of words: first word, word
    after the last), in place of columns with these names.  A null or empty text has no words and
    becomes an empty text.  Repeated rows are copies of each other: all their
    words go, unless they are shorter than a window.
    """
    packed = B.pack_documents(docs, text)
    shards = np.uint64(packed.shards)

    def suffixes(batch: pa.RecordBatch) -> Suffixes:
        return Suffixes(Words(batch.column(batch.schema.names.index(text))), window)

    def survey(block: int, batch: pa.RecordBatch, _: bytes) -> Iterator[pa.RecordBatch]:
        picks, places = np.unique(suffixes(batch).picked(), return_counts=True)
        yield from B.messages(block, mix(picks) % shards, picks | (places > 1).astype(np.uint64))

    def deal(block: int, batch: pa.RecordBatch, answer: bytes) -> Iterator[pa.RecordBatch]:
        repeated = np.sort(np.frombuffer(answer, dtype=PICK))
        found = suffixes(batch)
        picks = found.picks()
        crowded = _contains(repeated, picks | FLAG)
        open_ = np.flatnonzero(crowded | _contains(repeated, picks))
        paths, crowded = found.paths(open_), crowded[open_]
        hashes, first, places = np.unique(path_hash(paths), return_index=True, return_counts=True)
        paths, crowded = paths[first], crowded[first]
        shard = np.where(crowded, mix(hashes), mix(paths["prefix"])) % shards
        paths["prefix"] |= (places > 1).astype(np.uint64)
        yield from B.messages(block, shard, paths)

    def remove(_: int, batch: pa.RecordBatch, answer: bytes) -> Iterator[pa.RecordBatch]:
        found = suffixes(batch)
        at = found.at[_contains(np.sort(np.frombuffer(answer, dtype=PICK)), path_hash(found.paths()))]
        depth = np.zeros(len(found.words) + 1, dtype=np.int64)
        depth[at] += 1
        depth[at + window] -= 1
        texts, removed, spans = _without(found.words, np.cumsum(depth[:-1]) > 0)
        i = batch.schema.names.index(text)
        yield B.extend(
            batch.set_column(i, pa.field(text, pa.string()), texts),
            n_words=pa.array(np.diff(found.words.first), pa.int64()), n_removed=removed, repeats=spans,
        )

    picked = B.answers(B.each_block(packed.frame, survey, B.ASKED), PICK, partial(repeated_picks, crowded_blocks=crowded_blocks))
    dealt = B.each_block(B.with_answers(packed.frame, picked), deal, B.ASKED)
    found = B.answers(dealt, PATH, deep_nodes)
    schema = B.extended(packed.schema, "n_words long, n_removed long, repeats array<struct<first: long, end: long>>")
    return B.each_block(B.with_answers(packed.frame, found), remove, schema)


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many lie in repeated passages, and a digest of the kept text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
