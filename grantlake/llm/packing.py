"""Pack documents into token sequences of one length, with little padding.

Each task reads its documents once and keeps a fixed number of sequences open.
A document longer than a sequence first gives whole sequences; its rest goes
where it leaves the least room.  If it fits nowhere, the fullest open sequence
is closed and a new one opened.  Memory is thus bounded whatever the number of
documents.  What is still open at the end of the tasks is joined to full
sequences in a second, much smaller pass.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.byte_bpe import PATTERN, RANKS_FILE, read_ranks
from grantlake.llm.words import slices
from grantlake.session import cut_lineage

LENGTH = 1024
OPEN = 64
#: Ends every document.
END = 0
#: Tokens that one task of the second pass joins, about.
MERGED_TOKENS = 4 << 20

PIECES = "doc_id {id}, start long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"
#: A piece: document, start in it, ids, tokens of the document.
Piece = tuple[object, int, np.ndarray, int]


class Packer:
    """Open sequences of at most ``length`` tokens, at most ``most`` of them."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.open: list[tuple[int, list[Piece]]] = []

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; gives the sequences that this closes."""
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            yield [(doc_id, start, ids[start : start + self.length], len(ids))]
        rest = ids[whole:]
        if not len(rest):
            return
        piece = (doc_id, whole, rest, len(ids))
        fitting = [i for i, (used, _) in enumerate(self.open) if used + len(rest) <= self.length]
        if not fitting:
            if len(self.open) == self.most:
                yield self.open.pop(max(range(self.most), key=lambda i: self.open[i][0]))[1]
            self.open.append((len(rest), [piece]))
            return
        used, pieces = self.open.pop(max(fitting, key=lambda i: self.open[i][0]))
        pieces.append(piece)
        if used + len(rest) == self.length:
            yield pieces
        else:
            self.open.append((used + len(rest), pieces))


@lru_cache(maxsize=1)
def _encoding(name: str) -> tiktoken.Encoding:
    ranks = read_ranks(SparkFiles.get(name))
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _rows(sequences: list[tuple[int, bool, list[Piece]]], id_type: pa.DataType) -> pa.RecordBatch:
    flat = [(p, number, open_, offset) for number, open_, pieces in sequences
            for p, offset in zip(pieces, np.cumsum([0, *(len(p[2]) for p in pieces)]).tolist())]
    return pa.RecordBatch.from_arrays([
        pa.array([p[0] for p, *_ in flat], id_type), pa.array([p[1] for p, *_ in flat], pa.int64()),
        pa.array([p[2].astype("<u4").tobytes() for p, *_ in flat], pa.binary()),
        pa.array([p[3] for p, *_ in flat], pa.int64()), pa.array([n for _, n, *_ in flat], pa.int64()),
        pa.array([o for *_, o in flat], pa.int64()), pa.array([o for _, _, o, _ in flat], pa.bool_()),
    ], ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "open"])


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, length: int = LENGTH, text: str = "text", doc_id: str = "doc_id",
    ranks_file: str = RANKS_FILE, open_sequences: int = OPEN,
) -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``length`` tokens.

    A document is its text's token ids and then id 0; a null or empty text
    is id 0 alone.  Each id lies in exactly one piece.  Columns: ``doc_id``,
    ``start`` (ids of the document before the piece), ``ids`` (little-endian
    unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  Other columns of ``docs`` are not read.  Rows that repeat an id are documents of their own.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(os.path.join(tokenizer_dir, ranks_file))
    id_type = docs.schema[doc_id].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = _encoding(ranks_file).encode_ordinary, Packer(length, open_sequences)
        number, kind = TaskContext.get().partitionId() << 32, pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for part in slices(batch, "text"):
                closed = []
                for name, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    for pieces in packer.add(name, np.array([*encode(value or ""), END], dtype=np.uint32)):
                        closed.append((number, False, pieces))
                        number += 1
                yield _rows(closed, kind)
        if packer.open:
            yield _rows([(number + i, True, pieces) for i, (_, pieces) in enumerate(packer.open)], kind)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lay pieces end to end, cutting them where a sequence is full."""
        number, used = (1 << 62) + (TaskContext.get().partitionId() << 32), 0
        for batch in batches:
            closed = []
            for row in batch.to_pylist():
                ids, start = np.frombuffer(row["ids"], dtype="<u4"), row["start"]
                while len(ids):
                    now = ids[: length - used]
                    closed.append((row["doc_id"], start, now.tobytes(), row["doc_tokens"], number, used, False))
                    ids, start, used = ids[len(now) :], start + len(now), used + len(now)
                    if used == length:
                        number, used = number + 1, 0
            columns = zip(*closed) if closed else [[]] * len(batch.schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), f.type) for c, f in zip(columns, batch.schema)], schema=batch.schema
            )

    schema = PIECES.format(id=id_type)
    placed = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(place, schema))
    tokens = placed.where("open").agg(F.sum(F.length("ids") / 4)).first()[0] or 0
    rest = placed.where("open").repartition(1 + int(tokens) // MERGED_TOKENS, "sequence_id")
    rest = rest.sortWithinPartitions("sequence_id", "offset")  # a repeated task must cut alike
    return placed.where("not open").union(rest.mapInArrow(join, schema)).drop("open").withColumnRenamed("doc_id", doc_id)


def sequence_report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return describe_pieces(pack_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]))


def describe_pieces(pieces: DataFrame, *others: str) -> DataFrame:
    """Where each piece lies, with a checksum of its ids, and the columns ``others`` as they are."""
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", *others,
    )
