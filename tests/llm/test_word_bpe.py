"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
import tokenizers

from grantlake.llm.word_bpe import VOCABULARY_FILE, TokenAutomaton, Tokenizer, encode_documents, stretches
from tests.llm.rows import documents

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(os.path.join(FOLDER, VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY_FILE))


def test_equals_library(tokenizer, library, spark, sf_medium):
    r = random.Random(1)
    texts = [x.text or "" for x in spark.read.parquet(f"{sf_medium}/documents.parquet").select("text").collect()]
    tokens = [t.removesuffix("</w>") for t in tokenizer.labels.values()]
    texts += ["".join(r.choices(tokens, k=8)) for _ in range(20000)]
    texts += ["".join(r.choices("aAbe nst'éß漢🙂\n\t0Σσ́ ", k=r.randint(0, 60))) for _ in range(5000)]
    texts += ["a" * n for n in range(70)] + ["ab" * 5000, " " * 300, "x<|endoftext|>Y <|startoftext|", "</w> İΑΣ ΑΣ"]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = tokenizer.encode(text).tolist()
        assert ids == expected.ids, text[:80]
        assert tokenizer.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_every_character_equals_library(tokenizer, library):
    texts = [f"a{chr(c)}b {chr(c)}" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(texts), 50_000):
        part = texts[start : start + 50_000]
        for text, expected in zip(part, library.encode_batch(part, add_special_tokens=False)):
            assert tokenizer.encode(text).tolist() == expected.ids, ascii(text)


def test_automaton_accepts_one_row_of_tokens_for_a_word():
    """A small vocabulary, made up here: merging by hand gives the same as the automaton."""
    merges = [("a", "a"), ("a", "b"), ("aa", "ab"), ("b", "a"), ("b", "a."), ("aa", "a"), ("ba", "ba.")]
    merges = [m for m in merges if m != ("aa", "a")] + [("aa", "a.")]
    automaton = TokenAutomaton(["a", "b", "a.", "b."], merges, ".")

    def merged(word):
        parts = [*word[:-1], word[-1] + "."]
        for pair in merges:
            i = 0
            while i < len(parts) - 1:
                if (parts[i], parts[i + 1]) == pair:
                    parts[i : i + 2] = ["".join(pair)]
                i += 1
        return parts

    for n in range(1, 11):
        for bits in range(2**n):
            word = "".join("ab"[bits >> i & 1] for i in range(n))
            assert [automaton.labels[t] for t in automaton.encode(word.encode())] == merged(word)


def test_stretches_cut_before_white_space():
    assert list(stretches("ab cd\nef", 1)) == ["ab", " cd", "\nef"]
    assert list(stretches("", 1)) == []


def test_documents(spark):
    docs = documents(spark, ["Hello there", None, "", "x " * 700_000], extra="IDS string")
    rows = {r.doc_id: r for r in encode_documents(docs, FOLDER).collect()}
    assert [rows[i].decoded for i in range(3)] == ["hello</w> there</w>", "", ""]
    assert len(rows[3].ids) == 700_000 and rows[1].ids == rows[2].ids == []
    assert encode_documents(docs.where("false"), FOLDER).count() == 0
