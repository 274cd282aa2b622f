"""Drop lines that many documents share (menus, licence notes, cookie banners).

A line is known by its *key*: the line without white space at both ends and
with A-Z in lower case.  The distinct line hashes of the corpus are split into
shards.  Each shard numbers its hashes with a minimal perfect hash function: a
rule of about three bits a hash that gives every one of them its own slot from
0 to n-1.  Slots index two compact arrays, a fingerprint and the number of
documents.  Blocks of documents send the hashes of their lines to the shards
and probe the arrays there; lines themselves never move or meet in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import blocks as B
from grantlake.llm.words import mix

WHITE = b" \t\n\v\f\r"
#: ``line``: 64 bits that choose shard and slot; ``check``: 32 more for the fingerprint; ``docs``: documents in the block.
ENTRY = np.dtype([("line", "<u8"), ("check", "<u4"), ("docs", "<u4")])


class MinimalPerfectHash:
    """Slots 0 to n-1 for n distinct 64-bit keys.

    Keys are thrown at a bit array level by level; a key alone on its bit stays
    there, the others go to the next, smaller level.  A key's slot is the number
    of taken bits before its own.  Keys that were not given at the start get an
    arbitrary slot or -1, which is why an index keeps fingerprints beside it.
    """

    ROOM = 2

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        offset = 0
        while len(keys):
            size = max(8, -(-self.ROOM * len(keys) // 8) * 8)
            at = self._place(keys, size)
            alone = np.bincount(at, minlength=size) == 1
            packed = np.packbits(alone)
            # Taken bits before each byte, carried on from the levels above.
            ranks = np.cumsum(np.bitwise_count(packed), dtype=np.int64)
            before = offset + np.concatenate([[0], ranks[:-1]])
            self.levels.append((size, packed, before.astype(np.uint32)))
            offset += int(ranks[-1])
            keys = keys[~alone[at]]
        self.size = offset

    def _place(self, keys: np.ndarray, size: int) -> np.ndarray:
        return (mix(keys, len(self.levels) + 1) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for number, (size, packed, before) in enumerate(self.levels):
            at = (mix(keys[left], number + 1) % np.uint64(size)).astype(np.int64)
            byte, bit = at >> 3, (at & 7).astype(np.uint16)
            bits = packed[byte].astype(np.uint16)
            taken = (bits >> (7 - bit)) & 1 == 1
            out[left[taken]] = (before[byte] + np.bitwise_count(bits >> (8 - bit)))[taken]
            left = left[~taken]
        return out


class LineIndex:
    """How many documents hold each line of one shard."""

    def __init__(self, entries: np.ndarray):
        lines, first = np.unique(entries["line"], return_index=True)
        self.hash = MinimalPerfectHash(lines)
        self.checks = np.zeros(len(lines), dtype=np.uint32)
        self.checks[self.hash.slots(lines)] = entries["check"][first]
        totals = np.bincount(self.hash.slots(entries["line"]), weights=entries["docs"], minlength=len(lines))
        self.docs = np.minimum(totals, 2**32 - 1).astype(np.uint32)

    def probe(self, entries: np.ndarray) -> np.ndarray:
        """Documents with each line; 0 for a line that the index does not know."""
        slots = self.hash.slots(entries["line"])
        known = (slots >= 0) & (self.checks[slots] == entries["check"]) if len(self.checks) else slots >= 0
        return np.where(known, self.docs[slots] if len(self.docs) else 0, 0)


def _lines(batch: pa.RecordBatch, text: str) -> Iterator[tuple[list[bytes], list[int]]]:
    """For each text its lines, and a 128-bit hash of each line's key; 0 for an empty key."""
    for value in batch.column(batch.schema.names.index(text)).cast(pa.binary()).to_pylist():
        value = value or b""
        keys = (x.strip(WHITE) for x in value.lower().split(b"\n"))  # lower() of bytes changes A-Z only
        yield value.split(b"\n"), [xxhash.xxh3_128_intdigest(k) if k else 0 for k in keys]


def drop_common_lines(docs: DataFrame, text: str = "text", min_documents: int = 10) -> DataFrame:
    """``docs`` without the lines whose key at least ``min_documents`` documents hold.

    The remaining lines stay in order, joined by a line feed.  Adds the
    columns ``n_lines`` (lines before) and ``n_dropped``, in place of columns
    with these names.  A null text counts as one empty line and becomes an
    empty text.  Empty lines have no key and always stay.  Every row counts as
    a document, repeated rows too; a line counts once in a document.
    """
    packed = B.pack_documents(docs, text)
    shards = packed.shards

    def ask(block: int, batch: pa.RecordBatch, _: bytes) -> Iterator[pa.RecordBatch]:
        found: dict[int, int] = {}
        for _text, hashes in _lines(batch, text):
            for h in set(hashes):
                found[h] = found.get(h, 0) + 1
        found.pop(0, None)
        entries = np.zeros(len(found), dtype=ENTRY)
        entries["line"] = np.fromiter((h & (2**64 - 1) for h in found), np.uint64, len(found))
        entries["check"] = np.fromiter((h >> 96 for h in found), np.uint32, len(found))
        entries["docs"] = np.fromiter(found.values(), np.uint32, len(found))
        yield from B.messages(block, mix(entries["line"]) % np.uint64(shards), entries)

    def decide(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        common = LineIndex(entries).probe(entries) >= min_documents
        return common, entries[common]

    def drop(_: int, batch: pa.RecordBatch, answer: bytes) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(answer, dtype=ENTRY)
        common = {(int(c), int(h)) for c, h in zip(known["check"], known["line"])}
        kept, before, dropped = [], [], []
        for lines, hashes in _lines(batch, text):
            rest = [x for x, h in zip(lines, hashes) if not h or (h >> 96, h & (2**64 - 1)) not in common]
            kept.append(b"\n".join(rest))
            before.append(len(lines))
            dropped.append(len(lines) - len(rest))
        yield B.extend(
            B.replace_text(batch, text, kept),
            n_lines=pa.array(before, pa.int64()), n_dropped=pa.array(dropped, pa.int64()),
        )

    asked = B.each_block(packed.frame, ask, B.ASKED)
    found = B.answers(asked, ENTRY, decide)
    schema = B.extended(packed.schema, "n_lines long, n_dropped long")
    return B.each_block(B.with_answers(packed.frame, found), drop, schema)


def common_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, how many are dropped as common, and a digest of the kept text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# The same report as one statement, for comparison.
COMMON_LINE_REPORT_SQL = r"""
WITH lines AS (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), numbered AS (
    SELECT doc, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM lines
), keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
), common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc, doc_id
"""
