"""BPE with word ends, as an automaton over tokens.

BPE is defined by merges, applied to a word one after another.  ``TokenAutomaton``
compiles them into a deterministic automaton that accepts exactly the rows of
tokens that BPE gives.  It starts with one state and an arc for each byte.  Each
merge ``u v -> uv`` then adds its *merge gadget*:

* the state after ``u`` loses its arc ``v``, since the two would have merged;
* wherever an arc ``u`` leaves, an arc ``uv`` leaves too;
* the new arc leads to a copy of the state that ``v`` led to.

Every text has one accepted row of tokens, and so has every beginning of it.
Encoding therefore goes through a word once and looks each arc up in a table.
Decoding writes the labels of the arcs.

The arcs a state has lost are stored, not those it has.  Tokens are numbered so
that all arcs lost by one merge are consecutive: a token is followed by those that
start with it, the latest merge first.  A state is then a short list of intervals.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from grantlake.llm.blocks import extend, extended
from grantlake.llm.words import slices

VOCABULARY_FILE = "word_bpe_49k.json"
#: How texts are split into words, as published with the vocabulary; white space is dropped.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words that a worker remembers before it starts anew.
REMEMBERED = 300_000
#: Characters of a text that are split into words at once.
STRETCH = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """``merges``: pairs of tokens in the order of their merging; each pair makes a token of its own.

    Tokens have numbers; ``labels`` gives their texts.  A token that ends with
    ``end`` ends a word.
    """

    def __init__(self, vocabulary: Iterable[str], merges: list[tuple[str, str]], end: str):
        made = {a + b for a, b in merges}
        if len(made) < len(merges):
            raise ValueError("two merges make the same token")
        self.labels = [t for t in vocabulary if t not in made] + [a + b for a, b in merges]
        number = {token: i for i, token in enumerate(self.labels)}
        pairs = list(enumerate(((number[a], number[b]) for a, b in merges), len(number) - len(merges)))

        longer: list[list[int]] = [[] for _ in number]  # what merges make from each token on the left, latest first
        size = [1] * len(number)
        for token, (left, _) in reversed(pairs):
            longer[left].append(token)
            size[left] += size[token]
        self.place = [0] * len(number)
        at = 0
        for token in range(len(number) - len(merges)):
            self.place[token], at = at, at + size[token]
        for token, following in enumerate(longer):  # a token is made later than its left part
            at = self.place[token] + 1
            for child in following:
                self.place[child], at = at, at + size[child]

        #: For the state after each token, the intervals of arcs that it lacks.
        self.lost: list[list[tuple[int, int]]] = [[] for _ in number]
        unused = set()
        for token, (left, right) in pairs:
            if left in unused or right in unused or not self.has_arc(left, right):
                unused.add(token)  # the two never meet
                continue
            if not self.labels[token].endswith(end):  # nothing follows the end of a word
                self.lost[token] = self.lost[right].copy()
            start = self.place[right]
            insort(self.lost[left], (start, next((self.place[c] for c in longer[right] if c < token), start + size[right])))

        byte = byte_letters()
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        self.length = array("i", [0]) * len(number)
        for label, token in number.items():
            letters = label.removesuffix(end) or label
            self.length[token] = len(letters)
            if token not in unused:
                (self.inner if letters == label else self.final)[bytes(map(byte.__getitem__, letters))] = token
        self.beginnings = {t[:n] for t in (*self.inner, *self.final) for n in range(1, len(t) + 1)}

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token ``state``."""
        place, lost = self.place[token], self.lost[state]
        i = bisect_right(lost, (place, len(self.place))) - 1
        return i < 0 or place >= lost[i][1]

    def encode(self, word: bytes) -> list[int]:
        """The numbers of the tokens of one word; empty only for an empty one."""
        end, length = len(word), self.length
        before = array("i", [-1]) * (end + 1)  # the token that ends at each place
        at, todo = 0, []
        while at < end:
            # Arcs that the word allows from here, the longest tried first.
            until = at
            while (until := until + 1) < end and (part := word[at:until]) in self.beginnings:
                if (token := self.inner.get(part)) is not None:
                    todo.append((at, token))
            if until == end and (token := self.final.get(word[at:])) is not None:
                todo.append((at, token))
            while True:
                since, token = todo.pop()
                at = since + length[token]
                # A beginning of the word has one accepted row, so a place that was reached needs no second visit.
                if before[at] < 0 and (since == 0 or self.has_arc(before[since], token)):
                    before[at] = token
                    break
        row = []
        while end:
            row.append(before[end])
            end -= length[row[-1]]
        return row[::-1]


class _Words(dict):
    """The ids of each word as bytes of an integer array, worked out at their first use."""

    def __init__(self, automaton: TokenAutomaton, ids: list[int]):
        self.automaton, self.ids = automaton, ids

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = array("i", [self.ids[t] for t in self.automaton.encode(word.encode())]).tobytes()
        return found


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """``text`` cut before white space into parts of about ``size`` characters, to bound memory."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


_SPACE = re.compile(r"[ \t\n\r]")


class Splitter:
    """Brings texts into the vocabulary's form (NFC, lower case) and cuts them into words."""

    def __init__(self, pattern: str):
        self._split = regex.compile(pattern).findall
        # Unicode grows: the few letters that Python doesn't know yet are left to the vocabulary's own library.
        everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
        newer = [x for x in regex.findall(r"[\p{L}\p{N}]", everything) if unicodedata.category(x) == "Cn"]
        self._late = re.compile(f"[{min(newer, default=everything[-1])}-{everything[-1]}]").search
        self._newer = set(newer)
        self._normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def __call__(self, text: str) -> list[str]:
        if self._late(text) and not self._newer.isdisjoint(text):
            return [word for word, _ in self._splitter.pre_tokenize_str(self._normalizer.normalize_str(text))]
        # The capital sigma has one small form here, wherever it stands.
        return self._split(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


class Tokenizer:
    """Encodes texts and decodes ids by a vocabulary file of the ``tokenizers`` library.

    The file must describe BPE with word ends over bytes, for texts in lower
    case.  Its added tokens are found in a text as they are written.
    """

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        model, added = found["model"], {x["content"]: x["id"] for x in found["added_tokens"]}
        automaton = TokenAutomaton(model["vocab"], [tuple(x) for x in model["merges"]], model["end_of_word_suffix"])
        self.words = _Words(automaton, [model["vocab"][t] for t in automaton.labels])
        self.labels = {i: t for t, i in (model["vocab"] | added).items()}
        self.added = {t: array("i", [i]).tobytes() for t, i in added.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, added)) + ")" if added else "(?!)").split
        self._split = Splitter(pattern)

    def encode(self, text: str) -> array:
        out = array("i")
        for part in self._cut(text):
            if part in self.added:
                out.frombytes(self.added[part])
                continue
            for stretch in stretches(part):
                out.frombytes(b"".join(map(self.words.__getitem__, self._split(stretch))))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The labels of the tokens, separated by spaces: the vocabulary comes without a rule that joins them."""
        return " ".join(map(self.labels.__getitem__, ids))


@lru_cache(maxsize=1)
def _tokenizer(name: str) -> Tokenizer:
    """Kept by a worker from task to task."""
    return Tokenizer(SparkFiles.get(name))


def encode_documents(
    docs: DataFrame, tokenizer_dir: str, text: str = "text", vocabulary_file: str = VOCABULARY_FILE
) -> DataFrame:
    """``docs`` with the columns ``ids`` (token ids) and ``decoded`` (their labels, separated by spaces).

    They take the place of columns with these names.  A null or empty text has
    no ids.  Texts of any length are encoded whole.
    """
    docs.sparkSession.sparkContext.addFile(os.path.join(tokenizer_dir, vocabulary_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary_file)
        for batch in batches:
            for part in slices(batch, text):
                ids, ends, decoded = array("i"), [0], []
                for value in part.column(part.schema.names.index(text)).to_pylist():
                    ids.extend(found := tokenizer.encode(value or ""))
                    decoded.append(tokenizer.decode(found))
                    ends.append(len(ids))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, dtype=np.int32)))
                yield extend(part, ids=lists, decoded=pa.array(decoded, pa.string()))

    return docs.mapInArrow(run, extended(docs.schema, "ids array<int>, decoded string"))


def word_token_report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
