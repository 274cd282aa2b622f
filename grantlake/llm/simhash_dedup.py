"""Group documents whose SimHash fingerprints differ in a few bits.

A fingerprint has 64 bits; each is the majority vote of one bit over the hashes
of all word shingles.  Two fingerprints are linked when they differ in at most
``MOST_BITS`` bits.  Comparing all pairs is out of reach, so every distinct
fingerprint gets a row in a *pivot distance table*: its Hamming distances to fixed
reference fingerprints (the pivots), kept apart for five fields of the 64 bits.

* Two linked fingerprints agree in at least three of the five fields, and there have
  equal distances to every pivot.  Candidates therefore meet under a hash of
  these distances, for each choice of three fields.
* By the triangle inequality, their distances to each pivot differ by no more
  than ``MOST_BITS``.  A pair whose largest difference is greater is discarded;
  the rest is verified on the fingerprints themselves.

Where very many different fingerprints meet (versions of one template), they
are linked without comparing pairs: two fingerprints differ in at most two bits
exactly if some third one is at most one bit from both, so each is filed under
the 65 values within one bit, and at most 65 can meet there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import blocks as B
from grantlake.llm.words import hash_runs, slices
from grantlake.operators.graph import connected_components
from grantlake.session import cut_lineage

MOST_BITS = 2
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
#: Five fields of 12 or 13 bits.
FIELDS = np.array([sum(1 << b for b in range(k, 64, 5)) for k in range(5)], dtype=np.uint64)
#: Above this number of different fingerprints under one key, pairs aren't compared.
CROWDED = 1024


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text's lower-case word shingles; 0 without words."""
    words = text.lower().split()  # for bytes, both know ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(line[a:b], 42) for a, b in zip(starts, ends)]), dtype=np.uint8)
    votes = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 8 << 16):
        votes += np.unpackbits(hashes[part : part + (8 << 16)].reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def _fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    values = [fingerprint(t or b"", shingle) for t in texts.cast(pa.binary()).to_pylist()]
    return pa.array(np.array(values, dtype=np.uint64).view(np.int64))


def distance_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distances to the pivots, by fingerprint, field and pivot."""
    apart = prints[:, None, None] ^ PIVOTS[None, None, :]
    return np.bitwise_count(apart & FIELDS[None, :, None])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        table = distance_table(prints)
        for kept in combinations(range(len(FIELDS)), len(FIELDS) - MOST_BITS):
            row = np.ascontiguousarray(table[:, kept, :]).reshape(len(prints), -1).view(np.uint64)
            width = row.shape[1]
            at = np.arange(len(prints)) * width
            key = hash_runs(row.ravel() + np.uint64(sum(1 << k for k in kept)), at, at + width)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], ["key", "print"])


def linked_groups(prints: np.ndarray) -> np.ndarray:
    """For each of some distinct fingerprints, the number of the first one it is linked to, over any links."""
    distances = distance_table(prints).sum(axis=1, dtype=np.int16)
    near = np.ones((len(prints), len(prints)), dtype=bool)
    for coordinate in distances.T:
        near &= np.abs(coordinate[:, None] - coordinate[None, :]) <= MOST_BITS
    left, right = np.nonzero(near)
    true = np.bitwise_count(prints[left] ^ prints[right]) <= MOST_BITS
    left, right = left[true], right[true]
    group = np.arange(len(prints))
    while True:
        lower = group.copy()
        np.minimum.at(lower, left, group[right])
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: list[np.ndarray] = []
        for members in batch.column(0):
            prints = members.values.to_numpy().view(np.uint64)
            group = linked_groups(prints)
            moved = np.flatnonzero(group != np.arange(len(prints)))
            found.append(np.stack([prints[moved], prints[group[moved]]]))
        if found:
            a, b = np.concatenate(found, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def fingerprint_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that connect exactly what lies within ``MOST_BITS`` bits, over any number of steps.

    ``prints``: distinct values in its one column ``print``.
    """
    keys = prints.mapInArrow(_keys, "key long, print long")
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keys.join(sizes, "key")
    members = shared.where(F.col("n") <= crowded).groupBy("key").agg(F.collect_list("print").alias("members"))
    compared = members.select("members").mapInArrow(_compare, "a long, b long")
    # Values within one bit of a fingerprint; at most 65 fingerprints share one.
    many = shared.where(F.col("n") > crowded).select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)))
    near = many.select("print", F.explode(flips).alias("flip")).select("print", F.expr("print ^ flip").alias("value"))
    meeting = near.groupBy("value").agg(F.collect_list("print").alias("members")).where(F.size("members") > 1)
    chained = meeting.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where("a != b")
    return compared.union(chained).distinct()


def group_near_copies(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3
) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included (null only if all ids there are null).  Texts
    without words, null ones too, have fingerprint 0 and link like any other.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column(0), _fingerprints(part.column(1), shingle)], ["id", "print"])

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    prints = cut_lineage(texts.mapInArrow(read, f"id {docs.schema[doc_id].dataType.simpleString()}, print long"))
    grouped = _with_component(prints)
    return grouped.select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("lowest").alias("component_id"),
    )


def _with_component(prints: DataFrame) -> DataFrame:
    """``prints`` (with columns id, print), the row's ``component`` and ``lowest``, the smallest id in it."""
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("id").alias("low")))
    reached = connected_components(fingerprint_links(distinct.select("print")))
    groups = distinct.join(reached.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    lowest = groups.groupBy("component").agg(F.min("low").alias("lowest"))
    return prints.join(groups.join(lowest, "component").select("print", "component", "lowest"), "print")


def drop_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest id, all columns unchanged.

    Where several rows of a group have that id, or none has an id, one of them stays.
    """
    packed = B.pack_documents(docs, text)

    def read(block: int, batch: pa.RecordBatch, _: bytes) -> Iterator[pa.RecordBatch]:
        column = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(np.full(len(batch), block, dtype=np.int64)), "row": pa.array(np.arange(len(batch))),
            "id": column[doc_id], "print": _fingerprints(column[text], shingle),
        })

    def keep(_: int, batch: pa.RecordBatch, answer: bytes) -> Iterator[pa.RecordBatch]:
        yield batch.take(pa.array(np.sort(np.frombuffer(answer, dtype=">u4")).astype(np.int64)))

    id_type = docs.schema[doc_id].dataType.simpleString()
    prints = cut_lineage(B.each_block(packed.frame, read, f"block long, row long, id {id_type}, print long"))
    first = _with_component(prints).where(F.col("id").eqNullSafe(F.col("lowest")))
    kept = first.groupBy("component").agg(F.min(F.struct("block", "row")).alias("at"))
    found = kept.select("at.block", F.unhex(F.lpad(F.hex("at.row"), 8, "0")).alias("found"))
    return B.each_block(B.with_answers(packed.frame, found), keep, packed.schema)


def near_copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return group_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
