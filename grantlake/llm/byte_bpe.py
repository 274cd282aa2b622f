"""Byte-level BPE as a transducer, and decoding as a stream.

BPE is defined by merges over a whole piece of text, yet its result is local: a
row of tokens is the encoding of its bytes exactly if no two neighbours would
have merged across their boundary.  The encoding can therefore be written from
left to right.  ``Transducer`` reads one byte at a time and keeps every boundary
from which a longer token may still start, with the tokens up to there.  Tokens
on which all of these agree are final and leave at once, so no more than one
token's length is ever looked ahead.  Such a set of boundaries is one state of
a deterministic machine; states and steps are worked out when a text first needs them.

Decoding keeps the bytes of an unfinished UTF-8 character as its state, so text
can be handed on after every token.
"""

from __future__ import annotations

import array
import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.blocks import extend, extended
from grantlake.llm.words import slices

#: How texts are split before merging, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Entries that a worker remembers before it starts anew.
REMEMBERED = 100_000
#: A step gets a state when it is asked for once more than this.
WORTH_A_STATE = 8


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Transducer:
    """Encodes one piece of text (bytes) at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token))}
        #: For each beginning of a token, and each token: the longest token that it starts with.
        self.longest = {b"": b""}
        for start in sorted(self.beginnings.union(ranks)):
            self.longest[start] = start if start in ranks else self.longest[start[:-1]]
        self.spines: dict[tuple[bytes, int], list[tuple[bytes, float, float]]] = {}
        self.agreed: dict[tuple[bytes, bytes], bool] = {}
        self.restart()

    def restart(self) -> None:
        """Forget all states."""
        self.states: dict[tuple, _State] = {}
        self.start = self.state(((b"", (b"",)),))

    def state(self, boundaries: tuple) -> _State:
        if boundaries not in self.states:
            self.states[boundaries] = _State(self, boundaries)
        return self.states[boundaries]

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge gives ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [self.ranks.get(a + b, inf) for a, b in zip(parts, parts[1:])]
            at = ranked.index(min(ranked))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _spine(self, token: bytes, side: int) -> list[tuple[bytes, float, float]]:
        """The tokens that stand at one end of ``token`` while it is merged: each with the ranks of its making and its end."""
        if (key := (token, side)) not in self.spines:
            out, end = [], inf
            while True:
                made = self.ranks[token] if len(token) > 1 else -1
                out.append((token, made, end))
                if len(token) == 1:
                    break
                token, end = self._halves(token)[side], made
            self.spines[key] = out
        return self.spines[key]

    def _lasting(self, left: bytes, right: bytes) -> bool:
        """Whether no merge ever crosses the boundary between two neighbouring tokens."""
        if not left:
            return True
        if (key := (left, right)) not in self.agreed:
            if len(self.agreed) > 4 * REMEMBERED:
                self.agreed.clear()
            self.agreed[key] = not any(
                (rank := self.ranks.get(a + b)) is not None
                and (at := max(rank, a_made, b_made)) < a_end and at <= b_end  # of equal ranks, the left one merges first
                for a, a_made, a_end in self._spine(left, 1) for b, b_made, b_end in self._spine(right, 0)
            )
        return self.agreed[key]

    def step(self, boundaries: tuple, byte: int) -> tuple[_State, list[int]]:
        following, ended, last = [], None, bytes((byte,))
        for since, tokens in boundaries:
            since += last
            if since in self.beginnings:
                following.append((since, tokens))
            if ended is None and since in self.ranks and self._lasting(tokens[-1], since):
                ended = (*tokens, since)
        following.append((b"", ended))
        # Tokens on which all boundaries agree are final; the last of them stays to judge the next one.
        final = 1
        while all(len(t) > final and t[final] == ended[final] for _, t in following):
            final += 1
        if final > 1:
            following = [(since, tokens[final - 1 :]) for since, tokens in following]
        return self.state(tuple(following)), [self.ranks[t] for t in ended[1:final]]

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:  # also for tokens that no merge gives
            return [self.ranks[piece]]
        if len(self.states) > REMEMBERED:
            self.restart()
        state, out = self.start, []
        for at, byte in enumerate(piece):
            if byte not in state and (tried := state.tried.get(byte, 0)) < WORTH_A_STATE:
                # Most steps in rare words are hardly ever asked for again.
                state.tried[byte] = tried + 1
                return out + self._finish(state.boundaries, piece[at:])
            state, final = state[byte]
            if final:
                out += final
        return out + state.rest

    def _finish(self, boundaries: tuple, text: bytes) -> list[int]:
        """The ids after ``boundaries`` if the piece ends with ``text``, by the same rule but without states.

        Only one row of tokens reaches the end without a boundary that merges
        would cross.  It is sought with the longest tokens first; a place from
        which no row leads on is passed once.
        """
        text = boundaries[0][0] + text
        known, end, closed = len(boundaries[0][0]), len(text), bytearray(len(text) + 1)
        agreed, longest = self.agreed, self.longest
        for since, tokens in boundaries:
            at, row = known - len(since), [tokens[-1]]
            token = self._longest_at(text, at)
            while True:
                left, least = row[-1], len(since) if len(row) == 1 else 0
                while len(token) > least:
                    if not closed[at + len(token)]:
                        lasting = agreed.get((left, token))
                        if lasting or lasting is None and self._lasting(left, token):
                            break
                    token = longest[token[:-1]]
                if len(token) > least:
                    row.append(token)
                    at += len(token)
                    if at == end:
                        return [self.ranks[t] for t in chain(tokens[1:], row[1:])]
                    token = self._longest_at(text, at)
                elif len(row) > 1:
                    closed[at] = 1
                    token = row.pop()
                    at -= len(token)
                    token = longest[token[:-1]]
                else:
                    break
        raise ValueError("the ranks lack a token for some byte")

    def _longest_at(self, text: bytes, at: int) -> bytes:
        """The longest token that ``text`` has from ``at`` on."""
        longest, token, end = self.longest, b"", at + 1
        while (found := longest.get(text[at:end])) is not None and end <= len(text):
            token = found
            end += 1
        return token


class _State(dict):
    """A set of open boundaries; for each next byte, the next state and the ids that become final.

    A boundary is given by the bytes since then and the tokens before it, of
    which the first has left already.
    """

    __slots__ = ("boundaries", "rest", "transducer", "tried")

    def __init__(self, transducer: Transducer, boundaries: tuple):
        self.transducer, self.boundaries = transducer, boundaries
        #: How often a next byte came up that has no step yet.
        self.tried: dict[int, int] = {}
        #: The ids still to come if the text ends here.
        self.rest = [transducer.ranks[t] for t in boundaries[-1][1][1:]]

    def __missing__(self, byte: int) -> tuple[_State, list[int]]:
        self[byte] = out = self.transducer.step(self.boundaries, byte)
        return out


class _Pieces(dict):
    """The ids of each piece of text as bytes of an integer array, worked out at their first use."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        if len(self) > 6 * REMEMBERED:
            self.clear()
        self[piece] = ids = array.array("i", self.transducer.encode(piece.encode())).tobytes()
        return ids


class Encoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._pieces, self._split = _Pieces(Transducer(ranks)), regex.compile(pattern).findall

    def encode(self, text: str) -> array.array:
        return array.array("i", b"".join(map(self._pieces.__getitem__, self._split(text))))


def _unfinished(data: bytes) -> int:
    """How many bytes at the end begin a UTF-8 character that may still be completed."""
    for back in range(1, min(3, len(data)) + 1):
        byte = data[-back]
        if byte >= 0xC0:
            needed = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
            return back if needed > back and byte < 0xF8 else 0
        if byte < 0x80:
            return 0
    return 0


class Decoder:
    """Turns ids into text token by token; what isn't UTF-8 becomes U+FFFD."""

    class _State(dict):
        """For each id: the text that it completes, and the next state."""

        def __init__(self, decoder: Decoder, pending: bytes):
            self.decoder, self.pending = decoder, pending

        def __missing__(self, token: int) -> tuple[str, Decoder._State]:
            data = self.pending + self.decoder.tokens[token]
            cut = len(data) - _unfinished(data)
            self[token] = out = data[:cut].decode("utf-8", "replace"), self.decoder.state(data[cut:])
            return out

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.states: dict[bytes, Decoder._State] = {}

    def state(self, pending: bytes) -> Decoder._State:
        if pending not in self.states:
            self.states[pending] = self._State(self, pending)
        return self.states[pending]

    def decode(self, ids) -> Iterator[str]:
        """The text after each token, which may be empty; then what is left at the end."""
        state = self.state(b"")
        for i in ids:
            text, state = state[i]
            yield text
        if state.pending:
            yield state.pending.decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _coder(name: str) -> tuple[Encoder, Decoder]:
    """Kept by a worker from task to task."""
    ranks = read_ranks(SparkFiles.get(name))
    return Encoder(ranks), Decoder(ranks)


def encode_documents(docs: DataFrame, tokenizer_dir: str, text: str = "text", ranks_file: str = RANKS_FILE) -> DataFrame:
    """``docs`` with the columns ``ids`` (token ids) and ``decoded`` (the text made from them again).

    They take the place of columns with these names.  A null or empty text has
    no ids.  Strings of special tokens are ordinary text.
    """
    docs.sparkSession.sparkContext.addFile(os.path.join(tokenizer_dir, ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coder(ranks_file)
        for batch in batches:
            for part in slices(batch, text):
                ids, ends, decoded = array.array("i"), [0], []
                for value in part.column(part.schema.names.index(text)).to_pylist():
                    ids.extend(encoder.encode(value or ""))
                    decoded.append("".join(decoder.decode(ids[ends[-1] :])))
                    ends.append(len(ids))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, dtype=np.int32)))
                yield extend(part, ids=lists, decoded=pa.array(decoded, pa.string()))

    return docs.mapInArrow(run, extended(docs.schema, "ids array<int>, decoded string"))


def token_report(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
