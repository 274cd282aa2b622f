"""XML delivery corpus: listing, sanitizing and parsing into flat record rows.

A corpus is a DataFrame of delivered files: ``path``, ``modification_time``,
``size_bytes`` and ``content`` (bytes).  It comes from a folder of files
(``read_xml_files``, Spark's ``binaryFile`` source) or from a table holding
the same columns.

Pipeline, all on Spark:

1. **list**: keep paths ending in ``.xml`` (case-sensitive), at any depth;
2. **sanitize**: delete the control characters XML forbids, raw or as
   character references.  No other byte changes, so a file keeps its
   encoding (the forbidden bytes are ASCII and never occur inside a UTF-8
   multi-byte sequence).  As a Spark column (``sanitize``) this is a
   ``regexp_replace`` over the bytes viewed as ISO-8859-1 text; inside the
   parsing task (``sanitize_bytes``) it is ``bytes.translate`` plus one
   regular expression anchored at ``&#``, about twenty times faster than a
   JVM regular expression over every character;
3. **parse**: one ``mapInArrow`` task per batch of files runs Python's
   expat parser (C) over each sanitized document.  A document up to
   ``TREE_PARSE_LIMIT`` is parsed once into a C tree, which both decides
   whether it is well-formed in its declared encoding and yields its
   records; a larger one is first checked in a pass with no callbacks and
   then streamed through a small callback state machine, so memory stays
   bounded.  Every ``AIUTO`` record of the registry namespace, at any depth,
   is emitted as flat rows: one ``grant`` row, one ``component`` row per
   component and one ``instrument`` row per instrument (child rows carry
   only the grant's key and date), plus one ``file`` status row per file.
   Rows leave the task as Arrow batches.  A file that fails emits only its
   status row, so a failed file contributes no rows at all.
4. Everything after the parse (trimming, years, amounts, lineage, the split
   into three tables) is built-in column expressions: see ``normalize``.

A large file is cut behind records into parts that different tasks parse.  Each part
gets the start tag and the end tag of the document's root, so it is a document of its
own.  If all parts are well-formed, so is the whole file.  If any isn't, the file is
checked and parsed as a whole, and that verdict counts: a cut may
have hit a comment, or records may lie deeper than below the root.  Python
gets a large file in slices in either case, never all of it at once.
"""

from __future__ import annotations

import codecs
import os
import re
import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from xml.parsers import expat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.functions.cleansing import (
    FORBIDDEN_CONTROLS,
    FORBIDDEN_REFERENCE,
    count_forbidden_controls,
    strip_forbidden_controls,
)
from grantlake.schemas import COMPONENT_XML_FIELDS, GRANT_XML_FIELDS, INSTRUMENT_XML_FIELDS

# Element names of the registry layout.
RECORD_TAG = "AIUTO"
COMPONENT_WRAPPER_TAG = "COMPONENTI_AIUTO"
COMPONENT_TAG = "COMPONENTE_AIUTO"
INSTRUMENT_WRAPPER_TAG = "STRUMENTI_AIUTO"
INSTRUMENT_TAG = "STRUMENTO_AIUTO"

XML_SUFFIX = ".xml"
BYTE_TRANSPARENT_CHARSET = "ISO-8859-1"

# Flat rows out of the parser.  ``kind`` is file, grant, component or instrument.
_KEY_FIELDS = [
    T.StructField("path", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("rec_no", T.LongType(), True),
    T.StructField("comp_no", T.IntegerType(), True),
    T.StructField("inst_no", T.IntegerType(), True),
    T.StructField("arrival_us", T.LongType(), True),
]
_STATUS_FIELDS = [
    T.StructField("failed", T.BooleanType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("root_namespace", T.StringType(), True),
    T.StructField("records", T.LongType(), True),
    T.StructField("components", T.LongType(), True),
    T.StructField("instruments", T.LongType(), True),
]
_RAW_COLUMNS = [*GRANT_XML_FIELDS, *COMPONENT_XML_FIELDS, *INSTRUMENT_XML_FIELDS]
PARSED_SCHEMA = T.StructType(
    _KEY_FIELDS + _STATUS_FIELDS + [T.StructField(c, T.StringType(), True) for c in _RAW_COLUMNS]
)
_PARSED_COLUMNS = PARSED_SCHEMA.fieldNames()

# A record's number tells its part of the file in the bits from here on.
PART_BITS = 32

# Rows emitted per Arrow batch by the parser.
PARSE_BATCH_ROWS = 4096

# A corpus held in fewer partitions than there are cores is spread over this
# many tasks per core, so uneven file sizes still balance.
SPREAD_FACTOR = 2


# ---------------------------------------------------------------------------
# Corpus sources
# ---------------------------------------------------------------------------


def read_xml_files(spark: SparkSession, directory: str) -> DataFrame:
    """Every ``*.xml`` file below ``directory`` as a corpus, paths relative to it.

    Spark packs small files into one task and reads each large one in its
    own; ``content`` is read only when a later step needs it.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{XML_SUFFIX}")
        .load(directory)
    )
    return corpus_from_binary_files(raw, directory)


def _scheme_free(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return path[len(scheme):]
    return path


def read_single_file(spark: SparkSession, path: str) -> DataFrame:
    """One file of any name as a corpus."""
    folder = path.rpartition("/")[0] or "."
    raw = spark.read.format("binaryFile").load(path)
    return corpus_from_binary_files(raw, folder).union(empty_xml_files(spark, path, suffix="", base=folder))


def empty_xml_files(spark: SparkSession, directory: str, suffix: str = XML_SUFFIX, base: str | None = None) -> DataFrame:
    """Corpus rows of the zero-byte ``*.xml`` files below ``directory``, which Spark's file source leaves out.

    Paths are relative to ``base``, by default to ``directory``.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(directory)
    found, rows = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True), []
    while found.hasNext():
        file = found.next()
        path = file.getPath().toString()
        if file.getLen() == 0 and path.endswith(suffix):
            rows.append((path, file.getModificationTime() / 1000))
    listed = spark.createDataFrame(rows, "path string, seconds double").select(
        "path", F.timestamp_seconds("seconds").alias("modificationTime"), F.lit(0).cast("bigint").alias("length"),
        F.lit(b"").alias("content"),
    )
    return corpus_from_binary_files(listed, base or directory)


def corpus_from_binary_files(raw: DataFrame, directory: str) -> DataFrame:
    """Turn ``binaryFile`` rows into corpus rows with paths relative to ``directory``."""
    prefix = _scheme_free(directory).rstrip("/") + "/"
    if "://" not in prefix and not prefix.startswith("/"):
        prefix = os.path.abspath(prefix) + "/"
    full = F.regexp_replace(F.col("path"), "^file:(//)?", "")
    relative = F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 30)).otherwise(full)
    return raw.select(
        relative.alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length").alias("size_bytes"),
        F.col("content"),
    )


def corpus_from_table(files: DataFrame) -> DataFrame:
    """A table of delivered files (path, modification_time, size_bytes, content) as a corpus."""
    return files.select("path", "modification_time", "size_bytes", "content")


def xml_file_listing(files: DataFrame) -> DataFrame:
    """The files the ingest reads: paths ending in ``.xml`` (case-sensitive), any depth."""
    return files.where(F.col("path").endswith(XML_SUFFIX))


def file_base_name(path_col) -> F.Column:
    """The last segment of a path, unchanged."""
    return F.regexp_extract(path_col, "[^/]*$", 0)


# ---------------------------------------------------------------------------
# Sanitizing
# ---------------------------------------------------------------------------


def sanitize(files: DataFrame) -> DataFrame:
    """Replace ``content`` by its bytes without forbidden control characters; add ``removed``."""
    text = F.decode(F.coalesce(F.col("content"), F.lit(b"")), BYTE_TRANSPARENT_CHARSET)
    return files.withColumn("_text", text).select(
        *[c for c in files.columns if c != "content"],
        F.encode(strip_forbidden_controls(F.col("_text")), BYTE_TRANSPARENT_CHARSET).alias("content"),
        count_forbidden_controls(F.col("_text")).cast("bigint").alias("removed"),
    )


# The same two steps for bytes held by a parsing task: raw control bytes go
# with ``bytes.translate``, which runs at memory speed, and references with a
# regular expression that only wakes up at ``&#``.
_RAW_CONTROL_BYTES = bytes(FORBIDDEN_CONTROLS)
_CONTROL_REFERENCE = re.compile(FORBIDDEN_REFERENCE.encode())


def sanitize_bytes(content: bytes) -> tuple[bytes, int]:
    """``content`` without the control characters XML forbids, and how many were deleted."""
    without_raw = content.translate(None, _RAW_CONTROL_BYTES)
    cleaned, references = _CONTROL_REFERENCE.subn(b"", without_raw)
    return cleaned, len(content) - len(without_raw) + references


# ---------------------------------------------------------------------------
# Parsing
# ---------------------------------------------------------------------------


# Encodings that the XML parser reads by itself.
_PARSER_ENCODINGS = {"utf-8", "utf8", "us-ascii", "ascii", "iso-8859-1", "utf-16"}
_DECLARATION = re.compile(rb"""\A(?:\xef\xbb\xbf)?<\?xml[^>]*?encoding\s*=\s*["']([^"']*)["'][^>]*\?>""")


def in_parser_encoding(content: bytes) -> bytes:
    """``content``, as UTF-8 without its declaration if it declares an encoding that the parser can't read.

    Raises ``ValueError`` if that encoding is unknown or the bytes don't fit it.
    """
    declared = _DECLARATION.match(content)
    if not declared or declared[1].decode("latin-1").lower() in _PARSER_ENCODINGS:
        return content
    name = declared[1].decode("latin-1")
    try:
        return content[declared.end():].decode(name).encode()
    except LookupError:
        raise ValueError(f"unknown encoding: {name}") from None


# The start of a character reference that may end in the next slice.
_OPEN_REFERENCE = re.compile(rb"&(?:#(?:[xX]?[0-9a-fA-F]*))?\Z")


def sanitize_slices(slices: Iterable[bytes]) -> Iterator[bytes]:
    """``sanitize_bytes`` for a document that comes in slices."""
    rest = b""
    for data in slices:
        data = rest + data.translate(None, _RAW_CONTROL_BYTES)
        opened = _OPEN_REFERENCE.search(data)
        end = opened.start() if opened else len(data)
        rest = data[end:]
        yield _CONTROL_REFERENCE.sub(b"", data[:end])
    yield rest


def slices_in_parser_encoding(slices: Iterator[bytes]) -> Iterator[bytes]:
    """``in_parser_encoding`` for a document that comes in slices, its declaration within the first."""
    first = next(slices, b"")
    declared = _DECLARATION.match(first)
    name = declared[1].decode("latin-1") if declared else "utf-8"
    if name.lower() in _PARSER_ENCODINGS:
        yield first
        yield from slices
        return
    try:
        decoder = codecs.getincrementaldecoder(name)()
    except LookupError:
        raise ValueError(f"unknown encoding: {name}") from None
    for data in chain([first[declared.end():]], slices):
        yield decoder.decode(data).encode()
    yield decoder.decode(b"", True).encode()


def check_document(content: bytes) -> tuple[bool, str | None, str | None]:
    """Whether ``content`` is one well-formed XML document; the error; the root namespace."""
    return check_slices([content])


def check_slices(slices: Iterable[bytes]) -> tuple[bool, str | None, str | None]:
    """``check_document`` for a document that comes in slices.

    Expat decodes the declared encoding (UTF-8 when undeclared) and rejects
    invalid bytes, truncation, mismatched tags and empty input.  Only the
    root element calls back into Python.
    """
    parser = expat.ParserCreate(namespace_separator=" ")
    root: list[str] = []

    def on_root(name, attrs):
        root.append(name)
        parser.StartElementHandler = None

    parser.StartElementHandler = on_root
    try:
        for data in slices:
            parser.Parse(data, False)
        parser.Parse(b"", True)
    except expat.ExpatError as exc:
        return False, str(exc), None
    name = root[0] if root else ""
    return True, None, (name.split(" ", 1)[0] if " " in name else None)


class _RecordExtractor:
    """Expat callbacks that turn registry records into flat rows as the document streams by.

    A field's value is the text of the first child element of that name,
    up to the element's first child element (character references,
    entities and CDATA resolved; comments skipped).  Components are the
    ``COMPONENTE_AIUTO`` children of the record's first ``COMPONENTI_AIUTO``;
    instruments the ``STRUMENTO_AIUTO`` children of a component's first
    ``STRUMENTI_AIUTO``.  Records may sit at any depth, even inside another
    record.  No tree is built, so memory does not grow with the document.
    """

    def __init__(self, namespace: str, emit):
        q = namespace + " "
        self.record_tag = q + RECORD_TAG
        self.comp_wrapper_tag = q + COMPONENT_WRAPPER_TAG
        self.comp_tag = q + COMPONENT_TAG
        self.inst_wrapper_tag = q + INSTRUMENT_WRAPPER_TAG
        self.inst_tag = q + INSTRUMENT_TAG
        self.grant_fields = {q + f: i for i, f in enumerate(GRANT_XML_FIELDS)}
        self.comp_fields = {q + f: i for i, f in enumerate(COMPONENT_XML_FIELDS)}
        self.inst_fields = {q + f: i for i, f in enumerate(INSTRUMENT_XML_FIELDS)}
        self.emit = emit
        self.depth = 0
        self.records: list[dict] = []
        self.rec_no = 0
        self.capture: list | None = None  # [values list, index, depth, text parts]

    def _finish_capture(self) -> None:
        values, index, _, parts = self.capture
        text = "".join(parts)
        values[index] = text if text else None
        self.capture = None

    def start(self, name, attrs):
        self.depth += 1
        if self.capture is not None:
            self._finish_capture()
        if name == self.record_tag:
            self.rec_no += 1
            self.records.append(
                {"depth": self.depth, "no": self.rec_no, "grant": [None] * len(GRANT_XML_FIELDS), "seen": set(),
                 "comps": [], "wrapper": 0, "comp": None, "inst": None}
            )
            return
        if not self.records:
            return
        rec = self.records[-1]
        rel = self.depth - rec["depth"]
        if rel == 1:
            index = self.grant_fields.get(name)
            if index is not None:
                if name not in rec["seen"]:
                    rec["seen"].add(name)
                    self.capture = [rec["grant"], index, self.depth, []]
            elif name == self.comp_wrapper_tag and rec["wrapper"] == 0:
                rec["wrapper"] = 1
        elif rel == 2:
            if rec["wrapper"] == 1 and name == self.comp_tag:
                rec["comp"] = {"values": [None] * len(COMPONENT_XML_FIELDS), "seen": set(), "insts": [], "wrapper": 0}
        elif rel == 3:
            comp = rec["comp"]
            if comp is not None:
                index = self.comp_fields.get(name)
                if index is not None:
                    if name not in comp["seen"]:
                        comp["seen"].add(name)
                        self.capture = [comp["values"], index, self.depth, []]
                elif name == self.inst_wrapper_tag and comp["wrapper"] == 0:
                    comp["wrapper"] = 1
        elif rel == 4:
            comp = rec["comp"]
            if comp is not None and comp["wrapper"] == 1 and name == self.inst_tag:
                rec["inst"] = {"values": [None] * len(INSTRUMENT_XML_FIELDS), "seen": set()}
        elif rel == 5:
            inst = rec["inst"]
            if inst is not None:
                index = self.inst_fields.get(name)
                if index is not None and name not in inst["seen"]:
                    inst["seen"].add(name)
                    self.capture = [inst["values"], index, self.depth, []]

    def end(self, name):
        if self.capture is not None and self.capture[2] == self.depth:
            self._finish_capture()
        if self.records:
            rec = self.records[-1]
            rel = self.depth - rec["depth"]
            if rel == 0:
                self.records.pop()
                self.emit(rec["no"], rec["grant"], rec["comps"])
            elif rel == 1 and name == self.comp_wrapper_tag and rec["wrapper"] == 1:
                rec["wrapper"] = 2
            elif rel == 2 and name == self.comp_tag and rec["comp"] is not None and rec["wrapper"] == 1:
                rec["comps"].append(rec["comp"])
                rec["comp"] = None
            elif rel == 3 and name == self.inst_wrapper_tag and rec["comp"] is not None and rec["comp"]["wrapper"] == 1:
                rec["comp"]["wrapper"] = 2
            elif rel == 4 and name == self.inst_tag and rec["inst"] is not None:
                rec["comp"]["insts"].append(rec["inst"]["values"])
                rec["inst"] = None
        self.depth -= 1

    def text(self, data):
        if self.capture is not None:
            self.capture[3].append(data)


# ---------------------------------------------------------------------------
# Cutting large files
# ---------------------------------------------------------------------------

# Files larger than this are cut into parts.
LARGE_FILE_BYTES = 16 << 20
# The parts are much smaller: a Python worker holds copies of a part and a tree five times its size.
PART_BYTES = 4 << 20

# Python gets a large file in slices of this size, so its memory does not grow with the file.
SLICE_BYTES = 4 << 20
# A file whose next cut is further away than this isn't cut.
PIECE_LIMIT = 4 * LARGE_FILE_BYTES

_PART_SCHEMA = "path string, arrival_us bigint, part int, document binary"
_PROLOG = re.compile(rb"\A(?:\xef\xbb\xbf)?(?P<declaration><\?xml\s.*?\?>)?(?:\s+|<\?.*?\?>|<!--.*?-->)*", re.S)
_ROOT_TAG = re.compile(rb"""<(?P<name>[^\s<>/!?]+)(?:\s+[^\s=<>/]+\s*=\s*(?:"[^"<]*"|'[^'<]*'))*\s*>""")
_RECORD_END = re.compile(rb"</(?:[^\s<>/:]+:)?" + RECORD_TAG.encode() + rb"\s*>")
# Inside these a record's end tag is ordinary text.
_QUOTING = [(b"<!--", b"-->"), (b"<![CDATA[", b"]]>"), (b"<?", b"?>")]


def cut_document(content: bytes, part_bytes: int) -> tuple[bytes, list[bytes], bytes]:
    """Pieces of a document cut behind records, and what makes each piece a document: (head, pieces, tail).

    The head goes before every piece but the first, the tail behind every piece
    but the last.  A document that can't be cut this way is one piece.
    """
    prolog = _PROLOG.match(content)
    root = _ROOT_TAG.match(content, prolog.end())
    # Entities that a document declares are unknown to its pieces; and a record must not be repeated as a root.
    if root is None or root["name"].rpartition(b":")[2] == RECORD_TAG.encode():
        return b"", [content], b""
    pieces, start, search = [], 0, part_bytes
    while found := _RECORD_END.search(content, search):
        end = found.end()
        quoted = [
            closed for opened, closed in _QUOTING if content.rfind(opened, start, end) > content.rfind(closed, start, end)
        ]
        if not quoted:
            pieces.append(content[start:end])
            start, search = end, end + part_bytes
        elif (search := content.find(quoted[0], end)) < 0:
            break
    pieces.append(content[start:])
    return (prolog["declaration"] or b"") + root[0], pieces, b"</" + root["name"] + b">"


def cut_slices(slices: Iterable[bytes], part_bytes: int) -> Iterator[bytes | None]:
    """The parts of a document that comes in slices, each a document; None at the end if the rest can't be cut."""
    rest = b""
    for data in slices:
        rest += data
        if len(rest) > part_bytes:
            head, pieces, tail = cut_document(rest, part_bytes)
            for number, piece in enumerate(pieces[:-1]):
                yield (head if number else b"") + piece + tail
            # What is left starts like the document, so it can be cut in turn.
            rest = (head if len(pieces) > 1 else b"") + pieces[-1]
        if len(rest) > PIECE_LIMIT:
            yield None
            return
    yield rest


def _in_slices(files: DataFrame, whole_bytes: int, passes: int) -> DataFrame:
    """The bytes of each file (path, content, arrival_us) in slices, in order, as often as ``passes`` says.

    A file up to ``whole_bytes`` is one slice, given once.  ``slices`` counts those of one pass, 0 for such a file.
    """
    content = F.coalesce("content", F.lit(b""))
    is_whole = F.octet_length(content) <= whole_bytes
    count = F.when(is_whole, 0).otherwise(F.ceil(F.octet_length(content) / SLICE_BYTES)).cast("int")
    steps = F.sequence(F.lit(0), F.greatest(count * passes - 1, F.lit(0)))
    start = (F.col("step") % F.greatest("slices", F.lit(1))) * SLICE_BYTES + 1
    body = F.when(F.col("slices") == 0, content).otherwise(F.substring(content, start, F.lit(SLICE_BYTES)))
    return files.select("path", "arrival_us", "content", count.alias("slices"), F.explode(steps).alias("step")).select(
        "path", "arrival_us", "slices", body.alias("body")
    )


def _sliced_files(batches):
    """(path, arrival_us, slices, bodies) of each file; ``bodies`` yields the slices of this file and those after it."""
    columns = ("path", "arrival_us", "slices", "body")
    rows = (row for batch in batches for row in zip(*(batch.column(c) for c in columns)))
    bodies = (row[3].as_py() for row in rows)
    for path, arrival_us, slices, body in rows:
        yield path.as_py(), arrival_us.as_py(), slices.as_py(), chain([body.as_py()], bodies)


def _cut_files(part_bytes: int):
    def run(batches):
        import pyarrow as pa

        for path, arrival_us, slices, bodies in _sliced_files(batches):
            own = islice(bodies, slices)
            for number, document in enumerate(cut_slices(own, part_bytes)):
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path], pa.string()),
                    "arrival_us": pa.array([arrival_us], pa.int64()),
                    "part": pa.array([number], pa.int32()),
                    "document": pa.array([document], pa.binary()),
                })
            for _ in own:
                pass

    return run


def _part_documents(batches):
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("path", "arrival_us", "part", "document"))):
            yield tuple(value.as_py() for value in row)


def _check_parts(batches):
    import pyarrow as pa

    for path, _, _, document in _part_documents(batches):
        try:
            sound = document is not None and check_document(in_parser_encoding(sanitize_bytes(document)[0]))[0]
        except ValueError:
            sound = False
        yield pa.RecordBatch.from_pydict({"path": pa.array([path], pa.string()), "sound": pa.array([sound])})


def _parse_large(large: DataFrame, namespace: str, batch_rows: int, tree_limit: int, part_bytes: int) -> DataFrame:
    """The rows of large files (path, content, arrival_us), parsed in parts (see module doc)."""
    tasks = large.sparkSession.sparkContext.defaultParallelism * SPREAD_FACTOR
    parts = _in_slices(large, 0, 1).mapInArrow(_cut_files(min(part_bytes, PART_BYTES)), _PART_SCHEMA).repartition(tasks, "path", "part")
    # One small row for each large file: it is sound if all of its parts are.
    judged = parts.mapInArrow(_check_parts, "path string, sound boolean").groupBy("path").agg(F.min("sound").alias("sound"))

    def parse_parts(batches):
        for path, arrival_us, part, document in _part_documents(batches):
            yield from parse_file(path, document, namespace, batch_rows, arrival_us, tree_limit, part << PART_BITS)

    sound = parts.join(F.broadcast(judged.where("sound")), "path", "left_semi").mapInArrow(parse_parts, PARSED_SCHEMA)
    others = large.join(F.broadcast(judged.where("NOT sound")), "path", "left_semi")
    return sound.union(_parse_in_slices(others, namespace, batch_rows, tree_limit, 0))


def _parse_in_slices(
    files: DataFrame, namespace: str, batch_rows: int, tree_limit: int, whole_bytes: int
) -> DataFrame:
    """The rows of files (path, content, arrival_us), each parsed by one task.

    A file above ``whole_bytes`` goes through that task twice, in slices: to be checked, then to be read.
    """

    def run(batches):
        for path, arrival_us, slices, bodies in _sliced_files(batches):
            if slices == 0:
                yield from parse_file(path, next(bodies), namespace, batch_rows, arrival_us, tree_limit)
                continue
            first, second = islice(bodies, slices), islice(bodies, slices)
            try:
                ok, error, root_ns = check_slices(slices_in_parser_encoding(sanitize_slices(first)))
            except ValueError as exc:
                ok, error, root_ns = False, str(exc), None
            for _ in first:
                pass
            records = _records_streamed(slices_in_parser_encoding(sanitize_slices(second)), namespace) if ok else ()
            yield from _flat_rows(path, records, (not ok, error, root_ns), batch_rows, arrival_us)
            for _ in second:
                pass

    return _in_slices(files, whole_bytes, 2).mapInArrow(run, PARSED_SCHEMA)


_ARROW_SCHEMA = None


def _arrow_schema():
    global _ARROW_SCHEMA
    if _ARROW_SCHEMA is None:
        import pyarrow as pa

        types = {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.BooleanType: pa.bool_()}
        _ARROW_SCHEMA = pa.schema([pa.field(f.name, types[type(f.dataType)], f.nullable) for f in PARSED_SCHEMA.fields])
    return _ARROW_SCHEMA


_NONE_GRANT = (None,) * len(GRANT_XML_FIELDS)
_NONE_COMP = (None,) * len(COMPONENT_XML_FIELDS)
_NONE_INST = (None,) * len(INSTRUMENT_XML_FIELDS)
_NONE_STATUS = (None,) * len(_STATUS_FIELDS)
_CHUNK_BYTES = 1 << 20
# Grant fields repeated on component and instrument rows: the grant key and date.
_GRANT_KEEP_FOR_CHILDREN = tuple(f in ("CAR", "COR", "DATA_CONCESSIONE") for f in GRANT_XML_FIELDS)

# Documents up to this size are parsed into a tree in C and walked; larger
# ones are streamed through expat callbacks so memory stays bounded.  A tree
# takes about five times the document's bytes (measured on registry dumps),
# so 16 MiB keeps each Python worker near 100 MiB, well inside the memory
# overhead a cluster gives it per task.
TREE_PARSE_LIMIT = 16 << 20


def _to_batch(rows: list[tuple]):
    import pyarrow as pa

    schema = _arrow_schema()
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(col, type=field.type) for col, field in zip(columns, schema)], schema=schema
    )


def _records_from_tree(root, namespace: str):
    """(rec_no, grant values, [(component values, [instrument values])]) for each record of a tree."""
    q = "{" + namespace + "}"
    grant_tags = [q + f for f in GRANT_XML_FIELDS]
    comp_tags = [q + f for f in COMPONENT_XML_FIELDS]
    inst_tags = [q + f for f in INSTRUMENT_XML_FIELDS]
    wrapper_tag, comp_tag = q + COMPONENT_WRAPPER_TAG, q + COMPONENT_TAG
    inst_wrapper_tag, inst_tag = q + INSTRUMENT_WRAPPER_TAG, q + INSTRUMENT_TAG
    for rec_no, rec in enumerate(root.iter(q + RECORD_TAG), 1):
        grant = tuple(_text(rec.find(t)) for t in grant_tags)
        comps = []
        wrapper = rec.find(wrapper_tag)
        if wrapper is not None:
            for comp in wrapper.findall(comp_tag):
                values = tuple(_text(comp.find(t)) for t in comp_tags)
                inst_wrapper = comp.find(inst_wrapper_tag)
                insts = (
                    [tuple(_text(i.find(t)) for t in inst_tags) for i in inst_wrapper.findall(inst_tag)]
                    if inst_wrapper is not None
                    else []
                )
                comps.append((values, insts))
        yield rec_no, grant, comps


_ENTITY = re.compile(rb"&([^\s&;#]+);")


def _tree(content: bytes) -> ET.Element:
    """The document's root.

    An entity that only a DTD elsewhere can declare is no error in a document
    that names such a DTD.  It stands for nothing, as in a streamed document.
    """
    parser = ET.XMLParser()
    if b"<!DOCTYPE" in content:
        parser.entity.update((name.decode("utf-8", "replace"), "") for name in _ENTITY.findall(content))
    parser.feed(content)
    return parser.close()


def _text(element) -> str | None:
    if element is None:
        return None
    return element.text or None


def _records_streamed(slices: Iterable[bytes], namespace: str):
    """The same records as ``_records_from_tree``, from expat callbacks in steps of at most 1 MiB."""
    done: list = []

    def emit(rec_no, grant, comps):
        done.append((rec_no, tuple(grant), [(tuple(c["values"]), [tuple(i) for i in c["insts"]]) for c in comps]))

    extractor = _RecordExtractor(namespace, emit)
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    parser.StartElementHandler = extractor.start
    parser.EndElementHandler = extractor.end
    parser.CharacterDataHandler = extractor.text
    for data in (data[i:i + _CHUNK_BYTES] for data in slices for i in range(0, len(data), _CHUNK_BYTES)):
        parser.Parse(data, False)
        done.sort(key=lambda r: r[0])
        yield from done
        done.clear()
    parser.Parse(b"", True)
    done.sort(key=lambda r: r[0])
    yield from done


def parse_file(
    path: str,
    content: bytes | None,
    namespace: str,
    batch_rows: int = PARSE_BATCH_ROWS,
    arrival_us: int | None = None,
    tree_limit: int = TREE_PARSE_LIMIT,
    records_before: int = 0,
):
    """Sanitize and parse one document; yield Arrow record batches of flat rows (last row: file status).

    Records are numbered in the document's order, from ``records_before`` + 1.
    """
    content, _ = sanitize_bytes(bytes(content) if content is not None else b"")
    records, root_ns = (), None
    try:
        content = in_parser_encoding(content)
        if len(content) <= tree_limit:
            root = _tree(content)
            ok, error = True, None
            root_ns = root.tag[1:].split("}", 1)[0] if root.tag.startswith("{") else None
            records = _records_from_tree(root, namespace)
        else:
            ok, error, root_ns = check_document(content)
            if ok:
                records = _records_streamed([content], namespace)
    except (ET.ParseError, ValueError) as exc:
        ok, error = False, str(exc)
    yield from _flat_rows(path, records, (not ok, error, root_ns), batch_rows, arrival_us, records_before)


def _flat_rows(path: str, records, status: tuple, batch_rows: int, arrival_us: int | None, records_before: int = 0):
    """Arrow record batches of a document's records, and of its status as the last row."""
    counts = [0, 0, 0]
    rows: list[tuple] = []
    for rec_no, grant, comps in records:
        rec_no += records_before
        head = (path, "grant", rec_no, None, None, arrival_us) + _NONE_STATUS
        rows.append(head + grant + _NONE_COMP + _NONE_INST)
        counts[0] += 1
        # Child rows carry only the grant's keys and date, not its long texts.
        keys = tuple(value if keep else None for value, keep in zip(grant, _GRANT_KEEP_FOR_CHILDREN))
        for ci, (comp, insts) in enumerate(comps, 1):
            rows.append((path, "component", rec_no, ci, None, arrival_us) + _NONE_STATUS + keys + comp + _NONE_INST)
            counts[1] += 1
            comp_id = comp[:1] + _NONE_COMP[1:]
            for ii, inst in enumerate(insts, 1):
                rows.append((path, "instrument", rec_no, ci, ii, arrival_us) + _NONE_STATUS + keys + comp_id + inst)
                counts[2] += 1
        if len(rows) >= batch_rows:
            yield _to_batch(rows)
            rows = []
    rows.append((path, "file", None, None, None, arrival_us) + status + tuple(counts) + _NONE_GRANT + _NONE_COMP + _NONE_INST)
    yield _to_batch(rows)


def _parse_partition(namespace: str, batch_rows: int, tree_limit: int):
    def run(batches):
        for batch in batches:
            for path, content, arrival_us in zip(*(batch.column(c) for c in ("path", "content", "arrival_us"))):
                yield from parse_file(path.as_py(), content.as_py(), namespace, batch_rows, arrival_us.as_py(), tree_limit)

    return run


def parse_corpus(
    files: DataFrame, namespace: str, batch_rows: int = PARSE_BATCH_ROWS, tree_limit: int = TREE_PARSE_LIMIT,
    any_name: bool = False, part_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Sanitize and parse every ``.xml`` file of a corpus into flat rows (see module doc).

    With ``any_name`` the files are read whatever their names.

    The deletion of forbidden characters happens inside the parsing task
    (``sanitize_bytes``), on the bytes it already holds; ``sanitize`` gives
    the same bytes as a Spark column for reports.

    Inputs with fewer partitions than the cluster has cores (one small
    Parquet file holding many documents) are spread first, so each core
    parses its own files.  Files above ``part_bytes`` are parsed in parts; in a stream, by one task in slices.
    """
    spark = files.sparkSession
    arrival = F.unix_micros(F.col("modification_time")) if "modification_time" in files.columns else F.lit(None)
    chosen = files if any_name else xml_file_listing(files)
    size = F.col("size_bytes") if "size_bytes" in files.columns else F.length("content")
    is_large, columns = F.coalesce(size > part_bytes, F.lit(False)), ["path", "content", arrival.cast("bigint").alias("arrival_us")]
    parse_files = _parse_partition(namespace, batch_rows, tree_limit)
    if files.isStreaming:
        return _parse_in_slices(chosen.select(*columns), namespace, batch_rows, tree_limit, part_bytes)
    large = None if chosen.where(is_large).select("path").isEmpty() else chosen.where(is_large).select(*columns)
    listed = (chosen.where(~is_large) if large is not None else chosen).select(*columns)
    cores = spark.sparkContext.defaultParallelism
    if listed.rdd.getNumPartitions() < cores:
        listed = listed.repartition(cores * SPREAD_FACTOR, "path")
    rows = listed.mapInArrow(parse_files, PARSED_SCHEMA)
    return rows if large is None else rows.union(_parse_large(large, namespace, batch_rows, tree_limit, part_bytes))


@dataclass(frozen=True)
class ParsedCorpus:
    """The parser's flat rows with accessors for each kind."""

    rows: DataFrame

    def file_status(self) -> DataFrame:
        """One row a file; a file parsed in parts has a row for each, which are added up."""
        status = self.rows.where(F.col("kind") == "file").select(
            "path", "failed", "error", "root_namespace", "records", "components", "instruments"
        )
        if status.isStreaming:
            return status
        return status.groupBy("path").agg(
            *(F.max(c).alias(c) for c in ("failed", "error", "root_namespace")),
            *(F.sum(c).alias(c) for c in ("records", "components", "instruments")),
        )

    def of_kind(self, kind: str) -> DataFrame:
        return self.rows.where(F.col("kind") == kind)


def parse(
    files: DataFrame, namespace: str, tree_limit: int = TREE_PARSE_LIMIT, part_bytes: int = LARGE_FILE_BYTES
) -> ParsedCorpus:
    return ParsedCorpus(parse_corpus(files, namespace, tree_limit=tree_limit, part_bytes=part_bytes))
