"""Tell a text's language by how well labelled text of each language explains it.

For each language a suffix automaton holds every substring of some labelled text.
A text is parsed against it greedily: the longest match from here, then the longest
one from there, and so on (cross-parsing).  Text in the same language needs few
long phrases, other text many short ones.  The language with the fewest phrases for a
character wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.llm.blocks import extend, extended
from grantlake.llm.words import slices

#: Labelled documents that each language is learned from, and characters of them kept, at most.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARACTERS = 60_000
#: Characters taken from one document, at most.
PASSAGE = 3000

_other = re.compile(r"[\W\d_]+")
_letter = regex.compile(r"\p{L}")


def plain(text: str | None) -> str:
    """Lower-case letters; everything between them is one space."""
    return _other.sub(" ", (text or "").lower())


def suffix_automaton(text: str) -> dict:
    """The start of an automaton that spells every substring of ``text``: characters lead to further dictionaries."""
    start: dict = {}
    nodes, lengths, links = [start], [0], [-1]
    last = 0
    for char in text:
        nodes.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        new, at = len(nodes) - 1, last
        while at >= 0 and char not in nodes[at]:
            nodes[at][char] = new
            at = links[at]
        if at >= 0:
            onward = nodes[at][char]
            if lengths[onward] > lengths[at] + 1:
                # The longer strings that end here part from the shorter ones.
                nodes.append(dict(nodes[onward]))
                lengths.append(lengths[at] + 1)
                links.append(links[onward])
                twin = len(nodes) - 1
                while at >= 0 and nodes[at].get(char) == onward:
                    nodes[at][char] = twin
                    at = links[at]
                links[onward] = onward = twin
            links[new] = onward
        last = new
    for node in nodes:
        for char, to in node.items():
            node[char] = nodes[to]
    return start


def phrases(start: dict, text: str) -> int:
    """How many longest matches it takes to spell ``text``; an unknown character is one of its own."""
    count, node = 1, start
    for char in text:
        if char in node:
            node = node[char]
        else:
            count += 1
            node = start.get(char, start)
    return count


@lru_cache(maxsize=2)
def _automata(sample: tuple[tuple[str, str], ...]) -> dict[str, dict]:
    """Built once by each worker."""
    return {lang: suffix_automaton(text) for lang, text in sample}


def detect(text: str | None, sample: tuple[tuple[str, str], ...]) -> tuple[str, float]:
    """The likeliest language, and by what share it needs fewer phrases than the next one."""
    if not sample or not _letter.search(text or ""):
        return "und", 0.0
    letters = plain(text)
    counts = sorted((phrases(start, letters), lang) for lang, start in _automata(sample).items())
    return counts[0][1], 1 - counts[0][0] / counts[1][0] if len(counts) > 1 else 1.0


def labelled_text(docs: DataFrame, usable: Column, text: str = "text", lang: str = "lang") -> tuple[tuple[str, str], ...]:
    """Up to ``SAMPLE_CHARACTERS`` of every language, from documents that ``usable`` admits; the same at every run.

    A long document gives one passage, which may lie anywhere in it.
    """
    known = docs.where(F.col(lang).isNotNull() & usable)
    # The documents with the smallest hashes are chosen.  A language's size tells how small these are
    # about, so few others are moved.  There is one row a language, and less in it than in the sample itself.
    sizes = F.broadcast(known.groupBy(lang).agg(F.count(F.lit(1)).alias("_size")))
    hashed = known.select(lang, text, F.xxhash64(text).alias("_order")).join(sizes, lang)
    likely = hashed.where(F.col("_order") / 2.0**64 + 0.5 <= 4 * SAMPLE_DOCUMENTS / F.col("_size"))
    start = 1 + F.pmod(F.xxhash64("_order"), F.greatest(F.length(text) - PASSAGE, F.lit(0)) + 1)
    passages = likely.select(
        lang, "_order", F.substring(F.col(text), start.cast("int"), F.lit(PASSAGE)).alias("_passage")
    ).where(F.col("_passage").rlike(r"\p{L}")).distinct()
    order = Window.partitionBy(lang).orderBy("_order", "_passage")
    some = passages.withColumn("_number", F.row_number().over(order)).where(F.col("_number") <= SAMPLE_DOCUMENTS)
    texts: dict[str, str] = {}
    for row in some.orderBy(lang, "_number").toLocalIterator():
        if len(texts.setdefault(row[0], "")) < SAMPLE_CHARACTERS:
            texts[row[0]] = (texts[row[0]] + plain(row["_passage"]) + " ")[:SAMPLE_CHARACTERS]
    return tuple(sorted(texts.items()))


def detect_languages(docs: DataFrame, sample: tuple[tuple[str, str], ...], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), in place of columns with these names.

    Whole texts are parsed.  A null text or one without a letter is ``und`` with
    score 0, and so is every text if there is no labelled sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = [detect(t, shared.value) for t in part.column(part.schema.names.index(text)).to_pylist()]
                yield extend(
                    part, lang_pred=pa.array([f[0] for f in found], pa.string()),
                    lang_score=pa.array([f[1] for f in found], pa.float64()),
                )

    return docs.mapInArrow(run, extended(docs.schema, "lang_pred string, lang_score double"))


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    found = detect_languages(docs.select("doc_id", "text"), labelled_text(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
