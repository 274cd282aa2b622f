"""Link vectors that point almost the same way.

Candidates come from spherical-cap filters.  A filter is a direction; a vector
passes it when it lies within a cap around that direction.  Vectors at a small
angle pass many filters together, others hardly any.  The directions form a
product code: after a random rotation the components fall into four parts, each
with its own small random code, and every choice of one code word for each part
is a direction.  Code words are scored once for each part, and the directions a
vector passes are listed from these scores (list decoding) without going through
the others.  The cap is as wide as it takes for a vector to pass ``PASSED``
filters, so none passes too few.  Vectors meet in a join on the filter, and each
pair is verified by its cosine in double precision.

The number of filters follows from the number of vectors, so that a filter holds
about as many unrelated vectors at every size.  Links are counted where both vectors
first meet and never leave a task as pairs; a filter with very many vectors is
compared cell by cell in several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.vectors import usable_rows
from grantlake.operators.graph import connected_components
from grantlake.session import cut_lineage

PARTS = 4
#: Filters that a vector passes.
PASSED = 40
#: Unrelated vectors in a filter, on average.
HELD = 16
#: Vectors of a filter that are compared in one cell.
CELL = 2048


class ProductCode:
    """Directions made of one code word for each part of the components."""

    def __init__(self, width: int, vectors: int):
        random = np.random.default_rng(width)
        self.width = -(-max(width, PARTS) // PARTS) * PARTS
        share = min(0.02, HELD / max(vectors, 1))
        self.words = max(2, round((PASSED / share) ** (1 / PARTS)))
        self.turn = np.linalg.qr(random.standard_normal((self.width, self.width)))[0]
        code = random.standard_normal((PARTS, self.words, self.width // PARTS))
        self.code = code / np.linalg.norm(code, axis=2, keepdims=True) / PARTS**0.5

    def decode(self, units: np.ndarray) -> np.ndarray:
        """The filters that each unit vector passes, in order: one row of ``PASSED`` numbers a vector."""
        turned = np.pad(units, ((0, 0), (0, self.width - units.shape[1]))) @ self.turn
        parts = np.einsum("npd,pwd->pnw", turned.reshape(len(units), PARTS, -1), self.code)
        # A direction among the best joins two halves that are among the best of theirs.
        halves, scores = [], []
        for i in range(0, PARTS, 2):
            pairs = (parts[i][:, :, None] + parts[i + 1][:, None, :]).reshape(len(units), -1)
            best = _highest(pairs, PASSED)
            halves.append(best)
            scores.append(np.take_along_axis(pairs, best, axis=1))
        sums = (scores[0][:, :, None] + scores[1][:, None, :]).reshape(len(units), -1)
        left, right = np.divmod(_highest(sums, PASSED), halves[1].shape[1])
        filters = np.take_along_axis(halves[0], left, axis=1) * self.words**2 + np.take_along_axis(halves[1], right, axis=1)
        return np.sort(filters, axis=1)


def _highest(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores of each row (all, if fewer), in any order."""
    return np.argpartition(-scores, n - 1, axis=1)[:, :n] if n < scores.shape[1] else np.tile(
        np.arange(scores.shape[1]), (len(scores), 1)
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors; scaled by the largest component first, so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _directed(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    valid, vectors = usable_rows(column, width)
    longer = vectors.any(axis=1)
    return valid[longer], _unit(vectors[longer])


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        valid, units = _directed(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(valid)), pa.array(list(units), pa.list_(pa.float64()))], ["id", "unit"]
        )


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each run of equal values in the first ``keys`` (whole-number) columns of sorted batches."""
    open_: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        key = np.stack([batch.column(i).to_numpy() for i in range(keys)], axis=1)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if open_ and tuple(key[a]) != last:
                yield pa.Table.from_batches(open_)
                open_ = []
            open_.append(batch.slice(a, b - a))
            last = tuple(key[a])
    if open_:
        yield pa.Table.from_batches(open_)


def _first_meeting(filters: list[np.ndarray], here: int) -> np.ndarray:
    """Which pairs share no filter below ``here``, as a matrix."""
    lower = [f[f < here] for f in filters]
    owner = np.repeat(np.arange(len(lower)), [len(f) for f in lower])
    shared, column, counts = np.unique(np.concatenate(lower), return_inverse=True, return_counts=True)
    column, owner = column[(several := counts[column] > 1)], owner[several]
    passes = np.zeros((len(filters), len(shared)), dtype=np.float32)
    passes[owner, column] = 1
    passes = passes[:, counts > 1]
    return passes @ passes.T == 0


def _link(least_cosine: float):
    """For each cell of a filter: links of each vector that are first seen there, and one vector linked to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, 3):
            here, low, high = (table.column(i)[0].as_py() for i in range(3))
            ids, part, copies = (table.column(n).to_numpy() for n in ("id", "part", "copies"))
            units = np.stack([x.values.to_numpy() for x in table.column("unit")])
            near = units @ units.T >= least_cosine
            np.fill_diagonal(near, False)
            if low != high:
                near &= part[:, None] != part[None, :]
            linked = np.flatnonzero(near.any(axis=1))
            if not len(linked):
                continue
            near = near[np.ix_(linked, linked)]
            filters = [table.column("filters")[int(i)].values.to_numpy() for i in linked]
            counts = (near & _first_meeting(filters, here)) @ copies[linked].astype(np.float64)
            # Connect what is connected: every vector with the smallest one within reach in this cell.
            group = np.arange(len(linked))
            while True:
                reached = np.where(near, group[None, :], len(group)).min(axis=1)
                lower = np.minimum(group, reached)
                lower = lower[lower]
                if (lower == group).all():
                    break
                group = lower
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[linked][group]), pa.array(counts.astype(np.int64))], ["a", "b", "links"]
            )

    return run


def link_similar(
    vectors: DataFrame, least_cosine: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``n_links``: other rows at a cosine of at least ``least_cosine``;
    ``component_id``: the smallest id reachable over links, the own included;
    ``kept``: whether that is the own id.  Vectors that are null, zero or hold a
    null or non-finite component have no links.  Every reported link is exact; a link
    close to the bound is missed when its vectors share no filter, which the
    tests measure at well under one in a hundred.  Equal vectors are compared
    once and always linked.  A null id has no component and isn't kept.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    rows = rows.withColumn("class", F.xxhash64("vector", F.hash("vector")))
    classes = cut_lineage(rows.groupBy("class").agg(
        F.min("id").alias("low"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")
    ))
    units = cut_lineage(classes.select("class", "vector").mapInArrow(_units, "id long, unit array<double>"))
    count, width = units.agg(F.count(F.lit(1)), F.max(F.size("unit"))).first()
    code = ProductCode(width or 1, count)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                filters = code.decode(usable_rows(part.column(1), width)[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(list(filters), pa.list_(pa.int64()))], ["id", "filters"]
                )

    filters = cut_lineage(units.mapInArrow(passed, "id long, filters array<long>"))
    sizes = filters.select(F.explode("filters").alias("filter")).groupBy("filter").agg(F.count(F.lit(1)).alias("n"))
    cells = F.ceil(F.col("n") / CELL)
    # A filter of more than one cell: every part of it meets every other in a cell of their own.
    places = (
        filters.select("id", F.explode("filters").alias("filter")).join(sizes.where("n > 1"), "filter")
        .withColumn("part", F.pmod(F.xxhash64("id"), cells))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), cells - 1)))
        .select("filter", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "part")
    )
    members = units.join(filters, "id").join(classes.select(F.col("class").alias("id"), "copies"), "id")
    met = places.join(members, "id").select("filter", "low", "high", "id", "part", "copies", "unit", "filters")
    linked = cut_lineage(
        met.repartition("filter", "low", "high").sortWithinPartitions("filter", "low", "high")
        .mapInArrow(_link(least_cosine), "a long, b long, links long")
    )
    links = linked.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    reached = connected_components(linked.select("a", "b").distinct()).withColumnRenamed("node", "class")
    grouped = classes.join(reached, "class", "left").withColumn("component", F.coalesce("component", "class"))
    lowest = grouped.groupBy("component").agg(F.min("low").alias("lowest"))
    told = (
        grouped.join(lowest, "component").join(links, "class", "left").join(units.select(F.col("id").alias("class"), F.lit(True).alias("usable")), "class", "left")
        .select("class", "usable", "lowest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    component = F.when(F.col("usable"), F.col("lowest")).otherwise(F.col("id"))
    return rows.select("id", "class").join(told, "class").select(
        F.col("id").alias(vec_id),
        F.when(F.col("usable"), F.col("links")).otherwise(0).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def similar_vector_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's links, and the group it belongs to."""
    return link_similar(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


# The links of each vector as one statement, for comparison.
SIMILAR_VECTOR_LINKS_SQL = """
WITH usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, count(*) AS n FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.95 GROUP BY a.vec_id
)
SELECT vec_id, coalesce(n, 0) AS n_links FROM embeddings LEFT JOIN links USING (vec_id)
"""
