"""Compress vectors to short codes by product quantisation.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in that position's codebook.  Codebooks are learned from all
vectors, by a fixed number of rounds of assigning parts and averaging.

Looking at every entry for every part is mostly wasted: parts that lie close
together have the same few candidates.  Parts are therefore laid on a coarse
grid.  For a grid cell, an entry is *dominated* if its least distance to the
cell exceeds the greatest distance of another one: then it is nearest to no point of
the cell.  A task remembers the other entries by cell, and a part is compared
exactly with the entries of its cell only.  Components are whole numbers, so results
are exact and don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.blocks import extend, extended
from grantlake.llm.vectors import usable_rows
from grantlake.session import cut_lineage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components are multiplied by this before they are rounded down to whole numbers.
SCALE = 256
#: Whole components are held between these bounds, so that distances fit into 64 bits.
LARGEST = 1 << 26
#: Grid cells that a task remembers for each part before it starts anew.
REMEMBERED = 50_000
#: Vectors worked on at once.
BATCH = 4096


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def whole_parts(column: pa.Array, parts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of usable vectors, and their parts as whole numbers (vectors x parts x components)."""
    rows, values = usable_rows(column, width)
    whole = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return rows, whole.reshape(len(rows), parts, width // parts)


class Grid:
    """Finds the nearest codebook entry for many parts at one position."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # A cell is about as wide as the entries are spread, halved: few cells, yet few entries for each.
        spread = int(entries.std(axis=0).mean()) if len(entries) else 0
        self.shift = max(0, spread.bit_length() - 1)
        self.cells: dict[bytes, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell, the entries that no other one dominates, in ascending order."""
        low = (cells << self.shift)[:, None, :]
        high = low + (1 << self.shift) - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return [np.flatnonzero(x) for x in least <= greatest.min(axis=1, keepdims=True)]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equally near ones, and its squared distance."""
        if not len(parts):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        cells, cell = np.unique(parts >> self.shift, axis=0, return_inverse=True)
        keys = [x.tobytes() for x in cells]
        new = [i for i, key in enumerate(keys) if key not in self.cells]
        if len(self.cells) + len(new) > REMEMBERED:
            self.cells, new = {}, list(range(len(keys)))
        for some in (new[i : i + 256] for i in range(0, len(new), 256)):
            self.cells.update(zip((keys[i] for i in some), self._candidates(cells[some])))
        known = [self.cells[key] for key in keys]
        sizes = np.array([len(x) for x in known])
        starts, count = np.cumsum(sizes) - sizes, sizes[cell]
        first = np.cumsum(count) - count
        owner = np.repeat(np.arange(len(parts)), count)
        entry = np.concatenate(known)[np.arange(len(owner)) - np.repeat(first - starts[cell], count)]
        distance = ((parts[owner] - self.entries[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance, first)
        hits = np.flatnonzero(distance == best[owner])
        return entry[hits[np.unique(owner[hits], return_index=True)[1]]], best


def _assigned(batch: pa.RecordBatch, vector: str, grids: list[Grid], width: int):
    """Positions of usable vectors in a batch, their parts, codes and squared distances by part."""
    rows, parts = whole_parts(batch.column(batch.schema.names.index(vector)), len(grids), width)
    found = [grid.nearest(parts[:, i]) for i, grid in enumerate(grids)]
    return rows, parts, np.stack([x[0] for x in found], axis=1), np.stack([x[1] for x in found], axis=1)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BATCH):
            yield batch.slice(start, BATCH)


def learn_codebooks(
    vectors: DataFrame, vector: str, vec_id: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks (parts x entries x components) learned from all usable vectors.

    They start as the parts of the vectors with the smallest ids (of equal ids,
    the smaller vectors).  Each round replaces an entry by the average of its parts, rounded
    down; an entry without parts stays.  Only sums for each entry leave the
    tasks, so what reaches the driver has the size of the codebooks.
    """
    kept = vectors.where(usable(vector)).select(vec_id, vector)
    longest = kept.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    first = kept.orderBy(vec_id, vector).limit(entries).select(vector).toArrow().column(0).combine_chunks()
    books = whole_parts(first, parts, width)[1].transpose(1, 0, 2)

    for _ in range(rounds if books.shape[1] else 0):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            grids = [Grid(x) for x in books]
            total, count = np.zeros(books.shape, dtype=np.int64), np.zeros(books.shape[:2], dtype=np.int64)
            for batch in _cut(batches):
                _, values, codes, _ = _assigned(batch, vector, grids, width)
                for i in range(parts):
                    np.add.at(total[i], codes[:, i], values[:, i])
                    count[i] += np.bincount(codes[:, i], minlength=books.shape[1])
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(part.astype(np.int32)), "entry": pa.array(entry.astype(np.int32)),
                "n": pa.array(count[part, entry]), "total": pa.array(list(total[part, entry]), pa.list_(pa.int64())),
            })

        found = kept.select(vector).mapInArrow(sums, "part int, entry int, n long, total array<long>")
        by_component = [F.sum(F.col("total")[i]).alias(str(i)) for i in range(width // parts)]
        books = books.copy()
        for part, entry, n, *total in found.groupBy("part", "entry").agg(F.sum("n"), *by_component).collect():
            books[part, entry] = [x // n for x in total]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector: str) -> DataFrame:
    """The usable rows of ``vectors`` with ``code`` (the entry of each part, two hex digits each) and ``error``.

    ``error`` is the squared distance to the coded vector.  Both take the place of columns with these names.
    """
    width = books.shape[0] * books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(x) for x in books]
        for batch in _cut(batches):
            rows, _, codes, distances = _assigned(batch, vector, grids, width)
            yield extend(
                batch.take(pa.array(rows)),
                code=pa.array([x.tobytes().hex() for x in codes.astype(np.uint8)], pa.string()),
                error=pa.array(distances.sum(axis=1)),
            )

    return vectors.mapInArrow(run, extended(vectors.schema, "code string, error long"))


def compress_vectors(
    vectors: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", parts: int = PARTS,
    entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with their codes (see ``encode_vectors``), and the codebooks.

    Vectors that are null or hold a null or non-finite component are left out.
    Shorter vectors are filled up with zeros.  Repeated rows are coded and
    averaged each.  Components beyond +-2**18 count as that.  Without any usable vector the result is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part: 1 to 256 entries")
    books = learn_codebooks(vectors, vector, vec_id, parts, entries, rounds)
    return encode_vectors(vectors, books, vector), books


def with_label_errors(coded: DataFrame, label: str = "label") -> DataFrame:
    """``coded`` with ``label_error``: the sum of ``error`` over all rows with an equal label, nulls together.

    Rows and sums are written first.  Spark then knows how large the sums are: it
    broadcasts few, and otherwise joins them with the rows, splitting common labels.
    """
    coded = cut_lineage(coded)
    sums = cut_lineage(coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error")))
    rows = coded.drop("label_error")
    return rows.join(sums, rows[label].eqNullSafe(sums["_label"])).drop("_label")


def vector_code_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vector: its code, its error, the errors of its label in sum, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = compress_vectors(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = with_label_errors(coded.select("vec_id", "label", "code", "error"))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
