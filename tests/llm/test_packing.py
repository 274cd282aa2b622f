"""Every token once, gapless sequences, little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from grantlake.llm import packing
from grantlake.llm.packing import describe_pieces, pack_documents, sequence_report
from tests.llm.rows import documents

FOLDER = os.environ["TOKENIZER_DIR"]


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [[*x.ids, 0] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check_sequences(rows, length):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end and n > 0
            end += n
        assert end <= length
    return sum(r.length for r in rows) / (length * len(sequences))


def test_report_holds_every_token_once(spark, sf_medium):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_medium}/documents.parquet").collect()}
    expected = dict(zip(docs, plain_ids(docs.values())))
    rows = sequence_report(spark, sf_medium).collect()
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    assert by_doc.keys() == expected.keys()
    for doc_id, pieces in by_doc.items():
        ids, at = np.array(expected[doc_id], dtype="<u4"), 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    assert check_sequences(rows, 1024) > 0.99


def test_odd_documents_and_second_pass(spark, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_TOKENS", 200)
    texts = [None, "", "a b c", "word " * 5000, *["one two three"] * 40]
    docs = documents(spark, texts, extra="start string").repartition(6)
    docs = docs.union(docs.where("doc_id = 2"))
    rows = describe_pieces(pack_documents(docs, FOLDER, length=16, open_sequences=2)).collect()
    total = sum(map(len, plain_ids([*texts, texts[2]])))
    assert sum(r.length for r in rows) == total
    assert check_sequences(rows, 16) > 0.9
    assert pack_documents(docs.where("false"), FOLDER).count() == 0
