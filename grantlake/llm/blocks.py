"""Documents packed into compressed blocks that can ask questions about the whole corpus.

Some operators must know, for pieces of a document (its lines, its word
windows), how often they occur elsewhere.  Joining every piece would move many
times the corpus.  Here a few thousand documents form one *block*: a single row
holding them compressed.  A block asks about its distinct pieces only, in one
packed message for each shard of the hash space, and gets one packed answer
back.  A piece that a third of all documents share is thus asked about once in
a block, not once in a document, and no shard receives more than one entry for
a piece and block.

Blocks are written to shared storage once, so that every later step sees the
same blocks even when executors are lost in between.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantlake.llm.words import slices
from grantlake.session import drop_stage, stage

#: Bytes of text in a block; a longer document forms a block of its own.
BLOCK_BYTES = 4 << 20
#: Bytes of text whose pieces one shard holds, on average.
SHARD_BYTES = 24 << 20

ASKED = "shard long, block long, asked binary"
FOUND = "block long, found binary"


@dataclass
class Blocks:
    """``frame``: block, payload, bytes; ``schema``: that of the packed documents."""

    frame: DataFrame
    schema: StructType
    location: str | None
    shards: int

    def drop(self) -> None:
        """Remove the blocks from shared storage, once nothing reads them any more."""
        drop_stage(self.frame.sparkSession, self.frame, self.location)


def pack_documents(docs: DataFrame, text: str = "text") -> Blocks:
    """Write ``docs`` (all columns, all rows) as blocks cut by the size of column ``text``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        codec = pa.Codec("zstd", compression_level=3)
        for batch in batches:
            for part in slices(batch, text, BLOCK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as writer:
                    writer.write_batch(part)
                raw = sink.getvalue()
                size = len(raw).to_bytes(8, "little")
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([number], pa.int64()),
                    "payload": pa.array([size + codec.compress(raw, asbytes=True)], pa.binary()),
                    "bytes": pa.array([len(raw)], pa.int64()),
                })
                number += 1

    frame, location = stage(docs.mapInArrow(pack, "block long, payload binary, bytes long"))
    total = frame.agg(F.sum("bytes")).first()[0] or 0
    return Blocks(frame, docs.schema, location, 1 + total // SHARD_BYTES)


def unpack(payload: pa.Scalar) -> pa.RecordBatch:
    """The documents of one block."""
    raw = memoryview(payload.as_buffer())
    data = pa.Codec("zstd").decompress(raw[8:], decompressed_size=int.from_bytes(raw[:8], "little"))
    return pa.ipc.open_stream(data).read_next_batch()


def each_block(
    frame: DataFrame, work: Callable[..., Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """Apply ``work(block, documents, answers)`` to each row of a frame of blocks.

    ``answers`` is the concatenation of the binary values in column ``found``,
    or empty where the frame has no such column or the row no value.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            found = batch.column(names.index("found")) if "found" in names else None
            for i in range(len(batch)):
                parts = (found[i].as_py() or []) if found is not None else []
                yield from work(batch.column(0)[i].as_py(), unpack(batch.column(1)[i]), b"".join(parts))

    columns = ["block", "payload", *(["found"] if "found" in frame.columns else [])]
    return frame.select(*columns).mapInArrow(run, schema)


def messages(block: int, shard: np.ndarray, entries: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One packed message for each shard that occurs; ``entries`` is a structured array."""
    order = np.argsort(shard, kind="stable")
    shard, entries = shard[order], entries[order]
    cuts = np.flatnonzero(np.diff(shard)) + 1
    starts = np.concatenate([[0], cuts]).astype(np.int64)[: len(shard)]
    ends = np.concatenate([cuts, [len(shard)]]).astype(np.int64)[: len(starts)]
    if len(starts):
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array(shard[starts].astype(np.int64)),
            "block": pa.array(np.full(len(starts), block, dtype=np.int64)),
            "asked": pa.array([entries[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        })


def answers(asked: DataFrame, entry: np.dtype, decide: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Bring each shard's messages together and send back what ``decide`` finds in them.

    ``decide`` gets all entries of a shard and returns a mask of those worth an
    answer, and the answers for these.  A shard holds the pieces of about
    ``SHARD_BYTES`` of text.
    """

    def run(table: pa.Table) -> pa.Table:
        blocks = table.column("block").to_numpy()
        parts = [np.frombuffer(x.as_buffer(), dtype=entry) for x in table.column("asked")]
        sender = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
        mask, replies = decide(np.concatenate(parts))
        counts = np.bincount(sender[mask], minlength=len(parts))
        ends = np.cumsum(counts)
        chosen = np.flatnonzero(counts)
        return pa.table({
            "block": pa.array(blocks[chosen]),
            "found": pa.array([replies[ends[i] - counts[i] : ends[i]].tobytes() for i in chosen], pa.binary()),
        })

    return asked.groupBy("shard").applyInArrow(run, FOUND)


def with_answers(blocks: DataFrame, found: DataFrame) -> DataFrame:
    """Every block beside the list of its answers."""
    gathered = found.groupBy("block").agg(F.collect_list("found").alias("found"))
    return blocks.join(gathered, "block", "left")


def extended(schema: StructType, ddl: str) -> StructType:
    """``schema`` with the columns of ``ddl`` at the end, in place of columns of the same names."""
    added = StructType.fromDDL(ddl)
    names = {x.lower() for x in added.names}
    return StructType([*(x for x in schema if x.name.lower() not in names), *added])


def extend(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with columns at the end, in place of those of the same names."""
    names = {x.lower() for x in columns}
    kept = [i for i, x in enumerate(batch.schema.names) if x.lower() not in names]
    fields = [*(batch.schema.field(i) for i in kept), *(pa.field(k, v.type) for k, v in columns.items())]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *columns.values()], schema=pa.schema(fields))


def replace_text(batch: pa.RecordBatch, name: str, texts: list[bytes]) -> pa.RecordBatch:
    """``batch`` with other texts (in UTF-8) in its column ``name``."""
    i = batch.schema.names.index(name)
    return batch.set_column(i, pa.field(name, pa.string()), pa.array(texts, pa.binary()).cast(pa.string()))

