"""Exact top-k search by inner product.

Vectors are compared as whole numbers: each component ``x`` becomes
``floor(256 * x)``.  A query need not meet every vector:

* Vectors are processed from the longest to the shortest.  By Cauchy-Schwarz no
  inner product exceeds the product of the lengths, so a query is done once
  that product falls below its k-th best score.
* All vectors are rotated onto the singular vectors of the collection, so the
  first few components hold most of their length.  The inner product of these
  plus the product of the remaining lengths bounds the whole; only queries for
  which some vector's bound reaches the k-th best score are multiplied out.

Queries are taken in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.llm.vectors import usable_rows
from grantlake.session import cut_lineage, job_folder

SCALE = 256
#: Bytes of queries (as double numbers) that are sent to every task at once.
QUERY_BYTES = 8 << 20
#: The longest vectors, which give every query its first bound.
LONGEST = 2048
#: Rows multiplied at a time.
STEP = 1024


class Search:
    """A block of queries and the best candidates so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.queries, self.axes, self.k = ids, queries, axes, k
        self.head = max(1, len(axes) // 4)
        turned = queries @ axes
        self.first, self.rest = turned[:, : self.head], np.linalg.norm(turned[:, self.head :], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.least = np.full(len(ids), -np.inf)
        self.best = np.zeros(0, dtype=[("query", "<i8"), ("id", "<i8"), ("row", "<i8"), ("score", "<i8")])

    def offer(self, ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> None:
        """Score candidates, in any order; ``rows`` tells those with one id apart."""
        # A batch can run from the short end of one file into the long start of the next.
        length = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-length, kind="stable")
        ids, vectors, rows, length = ids[order], vectors[order], rows[order], length[order]
        turned = vectors @ self.axes
        first, rest = turned[:, : self.head], np.linalg.norm(turned[:, self.head :], axis=1)
        for at in range(0, len(ids), STEP):
            part = slice(at, at + STEP)
            slack = 1e-9 * self.length * length[at] + 1e-6  # for rounding
            open_ = np.flatnonzero(self.length * length[at] + slack >= self.least)
            if not len(open_):
                return
            bound = self.first[open_] @ first[part].T + np.outer(self.rest[open_], rest[part])
            near = bound >= (self.least - slack)[open_, None]
            some = near.any(axis=1)
            open_, near = open_[some], near[some]
            # Products in floating point discard most of what is left; whole numbers decide.
            near &= self.queries[open_] @ vectors[part].T >= (self.least - slack)[open_, None]
            query, vector = np.nonzero(near)
            query, vector = open_[query], vector + at
            other = self.ids[query] != ids[vector]
            self._keep(query[other], ids, vectors, rows, vector[other])

    def _keep(
        self, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray, vector: np.ndarray
    ) -> None:
        found = np.empty(len(query), dtype=self.best.dtype)
        found["query"], found["id"], found["row"] = query, ids[vector], rows[vector]
        for at in range(0, len(query), 1 << 16):
            part = slice(at, at + (1 << 16))
            found["score"][part] = np.einsum(
                "ij,ij->i", self.queries[query[part]].astype(np.int64), vectors[vector[part]].astype(np.int64)
            )
        found = np.concatenate([self.best, found])
        found = found[np.lexsort((found["id"], -found["score"], found["query"]))]
        starts = np.searchsorted(found["query"], np.arange(len(self.ids)))
        place = np.arange(len(found)) - starts[found["query"]]
        self.best = found[place < self.k]
        last = found[place == self.k - 1]
        self.least[last["query"]] = np.maximum(self.least[last["query"]], last["score"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        valid, vectors = usable_rows(batch.column(1))
        vectors = np.floor(SCALE * vectors)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(valid)), pa.array(list(vectors), pa.list_(pa.float64())),
             pa.array(np.linalg.norm(vectors, axis=1)), batch.column(2).take(pa.array(valid))],
            ["id", "vector", "length", "asks"],
        )


def _products(width: int):
    """Sums of products of every two components, by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            vectors = usable_rows(batch.column(0), width)[1]
            total += vectors.T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "total"])

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each query id, by the highest score that any of its vectors gives them."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id", "row")
    scores = found.groupBy("query_id", "vec_id", "row").agg(F.max("score").alias("score"))
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query id the ``k`` other rows with the highest inner products.

    Equal scores go to the smaller id.  A row with the query's own id is never
    its partner; rows repeated under one id count each.  If query rows repeat an
    id, all their vectors are searched, and another row gets the highest of its
    scores with them.  Vectors that are null
    or hold a null or non-finite component take no part, nor do rows without
    an id; missing components of shorter vectors count as zero.  Whole numbers
    must stay below 2**31.
    """
    spark = vectors.sparkSession
    columns = vectors.where(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")
    )
    whole = columns.mapInArrow(_whole, "id long, vector array<double>, length double, asks boolean")
    # From the longest on, over the whole collection and inside each task.
    ranged = whole.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
    ranged = cut_lineage(ranged.withColumn("row", F.monotonically_increasing_id()))
    width = ranged.agg(F.max(F.size("vector"))).first()[0] or 1
    cells = ranged.select("vector").mapInArrow(_products(width), "cell long, total double")
    sums = np.zeros(width * width)
    for cell, total in cells.groupBy("cell").agg(F.sum("total")).collect():  # width * width numbers
        sums[cell] = total
    axes = np.linalg.eigh(sums.reshape(width, width))[1][:, ::-1]

    def matrix(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = rows.select("id", "vector", "row").toArrow().combine_chunks()
        if not len(table):
            return np.zeros(0, dtype=np.int64), np.zeros((0, width)), np.zeros(0, dtype=np.int64)
        return table.column(0).to_numpy(), usable_rows(table.column(1).chunk(0), width)[1], table.column(2).to_numpy()

    longest = matrix(ranged.orderBy(F.desc("length"), "id").limit(LONGEST))
    queries = ranged.where("asks").dropDuplicates(["id", "vector"])
    count = queries.count()
    blocks = 1 + count * width * 8 // QUERY_BYTES
    numbered = cut_lineage(queries.withColumn("part", F.expr(f"pmod(xxhash64(id, vector), {blocks})")))
    location = job_folder(spark, "top-k")
    for part in range(blocks):
        ids, asked, _ = matrix(numbered.where(F.col("part") == part))
        search = Search(ids, asked, axes, k)
        search.offer(*longest)
        search.best = search.best[:0]  # these vectors come up again in the tasks
        shared = spark.sparkContext.broadcast(search)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = shared.value
            search.best = search.best[:0]  # a worker serves several tasks; the bounds stay valid
            for batch in batches:
                search.offer(batch.column(0).to_numpy(), usable_rows(batch.column(1), width)[1], batch.column(2).to_numpy())
            best = search.best
            yield pa.RecordBatch.from_arrays(
                [pa.array(search.ids[best["query"]]), *(pa.array(best[name]) for name in ("id", "row", "score"))],
                ["query_id", "vec_id", "row", "score"],
            )

        found = ranged.select("id", "vector", "row").mapInArrow(run, "query_id long, vec_id long, row long, score long")
        _best(found, k).drop("rank").write.mode("append").parquet(location)
        shared.unpersist()
    # Vectors of one id can lie in several blocks.
    return _best(spark.read.parquet(location), k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 50 == 0)


# The same search as one statement, for comparison.
NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT row_number() OVER () AS place, vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, max(CAST(list_dot_product(q.v::DOUBLE[], c.v::DOUBLE[]) AS BIGINT)) AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY q.vec_id, c.place, c.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
