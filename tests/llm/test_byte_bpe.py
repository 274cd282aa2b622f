"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from grantlake.llm.byte_bpe import PATTERN, RANKS_FILE, Decoder, Encoder, encode_documents, read_ranks
from tests.llm.rows import documents

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module", params=[RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return read_ranks(os.path.join(FOLDER, request.param))


def library(ranks):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_library(ranks, spark, sf_medium):
    r = random.Random(1)
    texts = [x.text or "" for x in spark.read.parquet(f"{sf_medium}/documents.parquet").select("text").limit(300).collect()]
    tokens = [t.decode("utf-8", "ignore") for t in ranks]
    texts += ["".join(r.choices(tokens, k=8)).replace(" ", "") for _ in range(20000)]
    texts += ["".join(r.choices("aAbe nst'éß漢🙂\n\t0", k=r.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * n for n in range(70)] + ["ab" * 5000, " " * 300, "<|endoftext|>", "​﻿ é"]
    encoder, decoder, expected = Encoder(ranks), Decoder(ranks), library(ranks)
    for text in texts:
        ids = list(encoder.encode(text))
        assert ids == expected.encode_ordinary(text), text[:80]
        assert "".join(decoder.decode(ids)) == text


def test_decoder_hands_on_whole_characters_only(ranks):
    decoder = Decoder(ranks)
    single = [ranks[bytes([b])] for b in "é漢🙂".encode()]
    assert list(decoder.decode(single)) == ["", "é", "", "", "漢", "", "", "", "🙂"]
    assert "".join(decoder.decode(single[:-1])) == "é漢�"


def test_documents(spark):
    docs = documents(spark, ["Hello there", None, "", "x " * 200_000], extra="IDS string")
    rows = {r.doc_id: r for r in encode_documents(docs, FOLDER).collect()}
    assert [rows[i].decoded for i in range(4)] == ["Hello there", "", "", "x " * 200_000]
    assert rows[0].ids == library(read_ranks(os.path.join(FOLDER, RANKS_FILE))).encode_ordinary("Hello there")
    assert rows[1].ids == rows[2].ids == []
    assert encode_documents(docs.where("false"), FOLDER).count() == 0
