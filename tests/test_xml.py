"""XML corpus: listing, sanitizing, quarantine and extraction of grants, components and instruments."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from xml.dom import minidom

import duckdb
import pytest
from pyspark.sql import functions as F

from grantlake.operators import normalize
from grantlake.schemas import DELIVERY_NAMESPACE
from grantlake.sources import xml_files

# All documents in these tests are made up for the tests; several are broken
# on purpose (truncated, mismatched tags, invalid bytes, control characters).
NS = "http://registry.example/aid/schema"
ARRIVAL = dt.datetime(2024, 1, 1, 12, 0, 0)


def document(records: str, encoding: str = "UTF-8", ns: str | None = NS, close: bool = True) -> bytes:
    xmlns = f' xmlns="{ns}"' if ns else ""
    body = f'<?xml version="1.0" encoding="{encoding}"?>\n<LISTA_AIUTI{xmlns}>\n{records}\n'
    if close:
        body += "</LISTA_AIUTI>\n"
    return body.encode("utf-8" if encoding.upper() == "UTF-8" else encoding)


def corpus(spark, files: dict[str, bytes]):
    rows = [(p, ARRIVAL, len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, size_bytes bigint, content binary")


# A made-up grant: one component with one instrument of which only the aid element is known.
RECORD = """<AIUTO><CAR>M-807</CAR><TITOLO_MISURA>Forni solari</TITOLO_MISURA><REGIONE_BENEFICIARIO>Molise</REGIONE_BENEFICIARIO>
<DATA_CONCESSIONE>2019-11-23</DATA_CONCESSIONE><COMPONENTI_AIUTO><COMPONENTE_AIUTO>
<ID_COMPONENTE_AIUTO>K4</ID_COMPONENTE_AIUTO><SETTORE_ATTIVITA>C.10.71</SETTORE_ATTIVITA>
<STRUMENTI_AIUTO><STRUMENTO_AIUTO><ELEMENTO_DI_AIUTO>64.5</ELEMENTO_DI_AIUTO></STRUMENTO_AIUTO></STRUMENTI_AIUTO>
</COMPONENTE_AIUTO></COMPONENTI_AIUTO></AIUTO>"""


# Every extraction test runs on both paths: the in-memory tree and the
# bounded-memory stream used for very large documents.
@pytest.fixture(params=[xml_files.TREE_PARSE_LIMIT, 0], ids=["tree", "stream"])
def tree_limit(request):
    return request.param


@pytest.fixture
def parsed(spark, tree_limit):
    def run(spark_session, files):
        return xml_files.parse(corpus(spark_session, files), NS, tree_limit=tree_limit)

    return run


def test_single_record_file(spark, parsed):
    p = parsed(spark, {"giugno/forni.xml": document(RECORD)})
    g = normalize.grants(p).collect()
    c = normalize.components(p).collect()
    s = normalize.instruments(p).collect()
    assert (len(g), len(c), len(s)) == (1, 1, 1)
    assert (g[0].CAR, g[0].TITOLO_MISURA, g[0].REGIONE_BENEFICIARIO, g[0].ANNO, g[0].FILE_SOURCE) == (
        "M-807", "Forni solari", "Molise", 2019, "forni.xml"
    )
    assert g[0].COR is None and g[0].CUP is None
    assert (c[0].ID_COMPONENTE_AIUTO, c[0].CAR_AIUTO, c[0].SETTORE_ATTIVITA, c[0].ANNO) == ("K4", "M-807", "C.10.71", 2019)
    assert (s[0].ID_COMPONENTE_AIUTO, s[0].IMPORTO_NOMINALE, s[0].ELEMENTO_DI_AIUTO, s[0].ANNO) == ("K4", 0.0, 64.5, 2019)


@pytest.mark.parametrize("encoding, fails", [("Shift_JIS", False), ("GB2312", False), ("windows-1252", False), ("foo", True), ("hex", True)])
def test_declared_encodings_never_stop_the_other_files(spark, parsed, encoding, fails):
    body = f'<?xml version="1.0" encoding="{encoding}"?>' + document(RECORD).decode().split("?>", 1)[-1]
    p = parsed(spark, {"odd.xml": body.encode("ascii"), "good.xml": document(RECORD)})
    assert {r.path: r.failed for r in p.file_status().collect()} == {"odd.xml": fails, "good.xml": False}
    assert normalize.grants(p).count() == 2 - fails


def test_namespace_written_with_references(spark, parsed):
    escaped = NS.replace(":", "&#58;", 1)
    inner = RECORD.replace("<AIUTO>", f'<AIUTO xmlns="{escaped}">')
    assert normalize.grants(parsed(spark, {"f.xml": document(inner, ns="http://other.example/schema")})).count() == 1


def test_control_byte_inside_a_reference(spark):
    raw = b"a&#\x011;b&#\x0265;c"
    row = xml_files.sanitize(corpus(spark, {"f.xml": raw})).first()
    assert (bytes(row.content), row.removed) == xml_files.sanitize_bytes(raw) == (b"ab&#65;c", 3)


def test_field_values(spark, parsed):
    record = """<AIUTO>
      <CAR>  first </CAR><CAR>second</CAR>
      <COR>\t007\n</COR>
      <TITOLO_MISURA>x &amp; y</TITOLO_MISURA>
      <TITOLO_PROGETTO><![CDATA[a<b]]></TITOLO_PROGETTO>
      <CUP>   </CUP>
      <REGIONE_BENEFICIARIO/>
      <DES_TIPO_MISURA>before<b>child</b>after</DES_TIPO_MISURA>
      <DENOMINAZIONE_BENEFICIARIO> Café　</DENOMINAZIONE_BENEFICIARIO>
      <DATA_CONCESSIONE>9999-99-99</DATA_CONCESSIONE>
      <UNREAD>ignored</UNREAD>
    </AIUTO>"""
    g = normalize.grants(parsed(spark, {"f.xml": document(record)})).first()
    assert g.CAR == "first"
    assert g.COR == "007"
    assert g.TITOLO_MISURA == "x & y"
    assert g.TITOLO_PROGETTO == "a<b"
    assert g.CUP == ""
    assert g.REGIONE_BENEFICIARIO is None
    assert g.DES_TIPO_MISURA == "before"
    assert g.DENOMINAZIONE_BENEFICIARIO == "Café"
    assert g.ANNO == 9999


def test_control_characters_are_removed_before_parsing(spark, parsed):
    record = "<AIUTO><CAR>a\x01b&#2;c&#x1F;d&#xB;e&#011;f&#0;g&#xBC;</CAR></AIUTO>"
    g = normalize.grants(parsed(spark, {"f.xml": document(record)})).first()
    assert g.CAR == "abcdefg¼"


def test_sanitize_counts_and_keeps_other_bytes(spark):
    raw = document("<AIUTO><CAR>a\x02&#x1F;&#10;é</CAR></AIUTO>")
    out = xml_files.sanitize(corpus(spark, {"f.xml": raw, "empty.xml": b""})).collect()
    by_path = {r.path: r for r in out}
    assert by_path["f.xml"].removed == 2
    assert bytes(by_path["f.xml"].content) == raw.replace(b"\x02", b"").replace(b"&#x1F;", b"")
    assert bytes(by_path["empty.xml"].content) == b"" and by_path["empty.xml"].removed == 0


def test_wrappers_and_amounts(spark, parsed):
    record = """<AIUTO><COR>1</COR><DATA_CONCESSIONE>2021</DATA_CONCESSIONE>
      <COMPONENTI_AIUTO>
        <COMPONENTE_AIUTO><ID_COMPONENTE_AIUTO>A</ID_COMPONENTE_AIUTO></COMPONENTE_AIUTO>
        <COMPONENTE_AIUTO><ID_COMPONENTE_AIUTO>B</ID_COMPONENTE_AIUTO><STRUMENTI_AIUTO/></COMPONENTE_AIUTO>
        <COMPONENTE_AIUTO><STRUMENTI_AIUTO>
          <STRUMENTO_AIUTO><ELEMENTO_DI_AIUTO>1e3</ELEMENTO_DI_AIUTO><IMPORTO_NOMINALE>1.000,50</IMPORTO_NOMINALE></STRUMENTO_AIUTO>
          <STRUMENTO_AIUTO><ELEMENTO_DI_AIUTO>nan</ELEMENTO_DI_AIUTO><IMPORTO_NOMINALE>-5</IMPORTO_NOMINALE></STRUMENTO_AIUTO>
        </STRUMENTI_AIUTO></COMPONENTE_AIUTO>
      </COMPONENTI_AIUTO>
      <COMPONENTI_AIUTO><COMPONENTE_AIUTO><ID_COMPONENTE_AIUTO>second wrapper</ID_COMPONENTE_AIUTO></COMPONENTE_AIUTO></COMPONENTI_AIUTO>
    </AIUTO>
    <AIUTO><COR>2</COR></AIUTO>
    <AIUTO><COR>3</COR><COMPONENTI_AIUTO/></AIUTO>"""
    p = parsed(spark, {"f.xml": document(record)})
    assert normalize.grants(p).count() == 3
    comps = sorted((r.ID_COMPONENTE_AIUTO or "-") for r in normalize.components(p).collect())
    assert comps == ["-", "A", "B"]
    inst = sorted((r.ELEMENTO_DI_AIUTO, r.IMPORTO_NOMINALE, r.ID_COMPONENTE_AIUTO, r.ANNO) for r in normalize.instruments(p).collect())
    assert inst == [(0.0, -5.0, None, 2021), (1000.0, 0.0, None, 2021)]


@pytest.mark.parametrize(
    "content, failed",
    [
        (document(RECORD), False),
        (document(RECORD, ns="http://other.example/schema"), False),
        (document(RECORD, ns=None), False),
        (document(RECORD + "<AIUTO><CAR>x</COR></AIUTO>" + RECORD), True),
        (document(RECORD)[:-40], True),
        (document(RECORD, close=False), True),
        (b"", True),
        (document(RECORD).replace(b"Forni solari", b"Forni \xc3\x28"), True),
        (document(RECORD.replace("Forni solari", "Forni più"), encoding="ISO-8859-1"), False),
    ],
)
def test_quarantine(spark, parsed, content, failed):
    report = normalize.file_report(parsed(spark, {"f.xml": content})).first()
    assert report.failed is failed
    if failed:
        assert (report.grants, report.components, report.instruments) == (0, 0, 0)


def test_failed_file_contributes_nothing_and_others_load(spark, parsed):
    bad = document(RECORD + "<AIUTO><CAR>x</COR></AIUTO>")
    p = parsed(spark, {"bad.xml": bad, "good.xml": document(RECORD)})
    assert [r.FILE_SOURCE for r in normalize.grants(p).collect()] == ["good.xml"]
    assert normalize.instruments(p).count() == 1


def test_namespace_and_listing(spark, tree_limit):
    files = {
        "a/other.xml": document(RECORD, ns="http://other.example/schema"),
        "a/b c/name +1.xml": document(RECORD),
        "upper.XML": document(RECORD),
        "note.txt": document(RECORD),
        "x.xml.bak": document(RECORD),
    }
    c = corpus(spark, files)
    assert sorted(r.path for r in xml_files.xml_file_listing(c).collect()) == ["a/b c/name +1.xml", "a/other.xml"]
    p = xml_files.parse(c, NS, tree_limit=tree_limit)
    status = {r.path: r for r in p.file_status().collect()}
    assert status["a/other.xml"].root_namespace == "http://other.example/schema"
    assert status["a/other.xml"].records == 0 and not status["a/other.xml"].failed
    assert [r.FILE_SOURCE for r in normalize.grants(p).collect()] == ["name +1.xml"]


def test_records_at_any_depth_and_repeats(spark, parsed):
    nested = f"<GRUPPO>{RECORD}</GRUPPO>{RECORD}"
    p = parsed(spark, {"f.xml": document(nested)})
    assert normalize.grants(p).count() == 2
    assert normalize.instruments(p).count() == 2


def test_entities_declared_elsewhere_are_no_error(spark, parsed):
    named = '<!DOCTYPE LISTA_AIUTI SYSTEM "aid.dtd">\n<LISTA_AIUTI'
    text = document("<AIUTO><CAR>M&agrave;1</CAR></AIUTO>")
    p = parsed(spark, {"dtd.xml": text.replace(b"<LISTA_AIUTI", named.encode(), 1), "none.xml": text})
    assert {r.path: r.failed for r in p.file_status().collect()} == {"dtd.xml": False, "none.xml": True}
    assert [r.CAR for r in normalize.grants(p).collect()] == ["M1"]


def prefixed(records: str) -> bytes:
    body = re.sub("(</?)(?=[A-Z])", r"\1r:", records)
    return f'<?xml version="1.0"?><!-- </AIUTO> -->\n<r:LISTA_AIUTI xmlns:r="{NS}" n="1 > 0">{body}</r:LISTA_AIUTI>'.encode()


def files_with_cuts_in_odd_places() -> dict[str, bytes]:
    numbered = [RECORD.replace("M-807", f"M-{i}") for i in range(40)]
    quoting = "".join(
        f"{r}<!-- {r} --><X><![CDATA[ {r} <!-- ]]></X><?note </AIUTO> ?>&#2;" for r in numbered[:12]
    )
    return {
        "plain.xml": document("".join(numbered)),
        "quoting.xml": document(quoting),
        "prefixed.xml": prefixed("".join(numbered)),
        "latin.xml": document("".join(numbered).replace("Forni", "Città"), encoding="ISO-8859-1"),
        "cp1252.xml": document("".join(numbered).replace("Forni", "Città €"), encoding="windows-1252"),
        "deeper.xml": document(f"<GRUPPO>{''.join(numbered)}</GRUPPO>"),
        "record-root.xml": f'<AIUTO xmlns="{NS}"><CAR>1</CAR>{"".join(numbered)}</AIUTO>'.encode(),
        "cut-off.xml": document("".join(numbered))[:-40],
        "bad-middle.xml": document("".join([*numbered[:20], "<a></b>", *numbered[20:]])),
        "after-root.xml": document("".join(numbered)) + RECORD.encode(),
        "bytes.xml": document("".join(numbered)).replace(b"M-30", b"M-\xff"),
        "other.xml": document("".join(numbered), ns="http://other.example/schema"),
        "empty.xml": b"",
    }


def rows_in_order(parsed):
    rows = parsed.rows.where("kind <> 'file'").orderBy("path", "rec_no", "kind", "comp_no", "inst_no")
    return [tuple(r) for r in rows.drop("rec_no").collect()]


@pytest.mark.parametrize("part_bytes", [1, 700, 5000])
def test_files_parsed_in_parts_equal_a_single_pass(spark, part_bytes):
    files = files_with_cuts_in_odd_places()
    whole, parts = (xml_files.parse(corpus(spark, files), NS, part_bytes=n) for n in (1 << 30, part_bytes))
    status = sorted(map(tuple, whole.file_status().collect()))
    assert sorted(map(tuple, parts.file_status().collect())) == status and {s[1] for s in status} == {True, False}
    assert rows_in_order(parts) == rows_in_order(whole)


def test_large_files_reach_python_in_slices(spark, monkeypatch):
    files = files_with_cuts_in_odd_places()
    whole = xml_files.parse(corpus(spark, files), NS, part_bytes=1 << 30)
    status, rows = sorted(map(tuple, whole.file_status().collect())), rows_in_order(whole)
    monkeypatch.setattr(xml_files, "SLICE_BYTES", 331)
    listed = corpus(spark, files).select("path", "content", F.unix_micros("modification_time").alias("arrival_us"))
    sliced = xml_files._in_slices(listed, 700, 2).withColumn("size", F.length("body"))
    assert sliced.agg(F.max("size")).first()[0] <= 700
    for parsed in (
        xml_files.parse(corpus(spark, files), NS, part_bytes=700),
        xml_files.ParsedCorpus(xml_files._parse_in_slices(listed, NS, 4096, 1 << 20, 700)),
    ):
        assert sorted(map(tuple, parsed.file_status().collect())) == status
        assert rows_in_order(parsed) == rows


def test_parts_are_smaller_than_the_files_left_whole(spark, monkeypatch):
    monkeypatch.setattr(xml_files, "PART_BYTES", 2 * len(RECORD))
    parsed = xml_files.parse(corpus(spark, {"a.xml": document(RECORD * 60)}), NS, part_bytes=20 * len(RECORD))
    grants = parsed.of_kind("grant").groupBy(F.shiftright("rec_no", xml_files.PART_BITS)).count().collect()
    assert sum(r["count"] for r in grants) == 60 and max(r["count"] for r in grants) <= 3


def test_references_across_slices_are_deleted():
    content = b"a&#\x012;b&#x1f;&amp;&#xBC;&#&#2;2;c&"
    for size in (1, 2, 3, 5, 100):
        slices = [content[i:i + size] for i in range(0, len(content), size)]
        assert b"".join(xml_files.sanitize_slices(slices)) == xml_files.sanitize_bytes(content)[0]


def test_a_file_without_cuts_is_given_up(monkeypatch):
    monkeypatch.setattr(xml_files, "PIECE_LIMIT", 5000)
    content = document(RECORD * 3 + f"<!-- {RECORD * 30} -->" + RECORD)
    slices = [content[i:i + 500] for i in range(0, len(content), 500)]
    assert list(xml_files.cut_slices(slices, 1000))[-1] is None


def test_cuts_lie_behind_records():
    content = document(RECORD * 30 + f"<!-- {RECORD * 30} -->" + RECORD * 30)
    head, pieces, tail = xml_files.cut_document(content, 2000)
    assert b"".join(pieces) == content and len(pieces) == 13
    assert sum(len(p) > 2000 + len(RECORD) for p in pieces) == 1  # the one around the comment
    assert all(xml_files.check_document(head * (i > 0) + p + tail * (i < len(pieces) - 1))[0] for i, p in enumerate(pieces))
    declared = content.replace(b"<LISTA", b"<!DOCTYPE LISTA_AIUTI [<!ENTITY a 'b'>]><LISTA", 1)
    assert xml_files.cut_document(declared, 2000) == (b"", [declared], b"")


# ---------------------------------------------------------------------------
# Brute force: an independent DOM walk over the whole small corpus
# ---------------------------------------------------------------------------

_FORBIDDEN = re.compile(
    rb"[\x00-\x08\x0b\x0c\x0e-\x1f]|&#0*(?:[0-8]|1[1-2]|1[4-9]|2[0-9]|3[0-1]);|&#x0*(?:[0-8]|[bBcC]|[eEfF]|1[0-9a-fA-F]);"
)


def _child(el, name):
    for node in el.childNodes:
        if node.nodeType == node.ELEMENT_NODE and node.namespaceURI == NS and node.localName == name:
            return node
    return None


def _children(el, name):
    return [n for n in el.childNodes if n.nodeType == n.ELEMENT_NODE and n.namespaceURI == NS and n.localName == name]


def _value(el, name):
    node = _child(el, name) if el is not None else None
    if node is None:
        return None
    parts = []
    for n in node.childNodes:
        if n.nodeType == n.ELEMENT_NODE:
            break
        if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE):
            parts.append(n.data)
    raw = "".join(parts)
    return None if raw == "" else raw.strip()


def _amount(v):
    if v is not None and re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", v):
        return float(v)
    return 0.0


def _year(d):
    return int(d[:4]) if d is not None and re.fullmatch(r"[0-9]{4}", d[:4]) else 0


def brute_force(files):
    grants, comps, insts = Counter(), Counter(), Counter()
    for path, content in files:
        if not path.endswith(".xml"):
            continue
        try:
            doc = minidom.parseString(_FORBIDDEN.sub(b"", content or b""))
        except Exception:
            continue
        for rec in doc.getElementsByTagNameNS(NS, "AIUTO"):
            car, cor, date = _value(rec, "CAR"), _value(rec, "COR"), _value(rec, "DATA_CONCESSIONE")
            grants[(car, cor, date, _year(date), _value(rec, "CUP"), path.rsplit("/", 1)[-1])] += 1
            wrapper = _child(rec, "COMPONENTI_AIUTO")
            for comp in _children(wrapper, "COMPONENTE_AIUTO") if wrapper is not None else []:
                cid = _value(comp, "ID_COMPONENTE_AIUTO")
                comps[(cid, car, cor, _value(comp, "SETTORE_ATTIVITA"), _year(date))] += 1
                iw = _child(comp, "STRUMENTI_AIUTO")
                for inst in _children(iw, "STRUMENTO_AIUTO") if iw is not None else []:
                    insts[(cid, _value(inst, "COD_STRUMENTO"), _amount(_value(inst, "ELEMENTO_DI_AIUTO")),
                           _amount(_value(inst, "IMPORTO_NOMINALE")), _year(date))] += 1
    return grants, comps, insts


def test_matches_brute_force_on_corpus(spark, sf_small, tree_limit):
    path = os.path.join(sf_small, "aid_files.parquet")
    files = duckdb.connect().execute(f"SELECT path, content FROM read_parquet('{path}')").fetchall()
    want_g, want_c, want_i = brute_force(files)
    p = xml_files.parse(xml_files.corpus_from_table(spark.read.parquet(path)), DELIVERY_NAMESPACE, tree_limit=tree_limit)
    got_g = Counter(
        (r.CAR, r.COR, r.DATA_CONCESSIONE, r.ANNO, r.CUP, r.FILE_SOURCE) for r in normalize.grants(p).collect()
    )
    got_c = Counter(
        (r.ID_COMPONENTE_AIUTO, r.CAR_AIUTO, r.COR_AIUTO, r.SETTORE_ATTIVITA, r.ANNO) for r in normalize.components(p).collect()
    )
    got_i = Counter(
        (r.ID_COMPONENTE_AIUTO, r.COD_STRUMENTO, r.ELEMENTO_DI_AIUTO, r.IMPORTO_NOMINALE, r.ANNO)
        for r in normalize.instruments(p).collect()
    )
    assert sum(want_g.values()) > 0
    assert got_g == want_g
    assert got_c == want_c
    assert got_i == want_i


def test_both_sanitizers_agree(spark, sf_small):
    path = os.path.join(sf_small, "aid_files.parquet")
    files = xml_files.corpus_from_table(spark.read.parquet(path))
    crafted = corpus(spark, {
        "c.xml": b"a\x00b\x1f&#0;&#00031;&#x0B;&#x000c;&#X1F;&#9;&#xA;&#13;&#xBC;&#xEF;&#101;&#32;&#x20;\t\r\n\xc3\xa9",
    })
    for corpus_frame in (files, crafted):
        jvm = {r.path: (bytes(r.content), r.removed) for r in xml_files.sanitize(corpus_frame).collect()}
        raw = {r.path: bytes(r.content or b"") for r in corpus_frame.collect()}
        assert jvm
        for p, content in raw.items():
            assert xml_files.sanitize_bytes(content) == jvm[p]
    cleaned, removed = xml_files.sanitize_bytes(raw["c.xml"])
    assert removed == 7
    assert cleaned == b"ab&#9;&#xA;&#13;&#xBC;&#xEF;&#101;&#32;&#x20;\t\r\n\xc3\xa9"


def test_rows_do_not_depend_on_batch_size(spark, sf_small):
    path = os.path.join(sf_small, "aid_files.parquet")
    files = xml_files.corpus_from_table(spark.read.parquet(path))
    by_size = []
    for batch_rows in (1, 7, xml_files.PARSE_BATCH_ROWS):
        rows = xml_files.parse_corpus(files, DELIVERY_NAMESPACE, batch_rows=batch_rows)
        by_size.append(sorted(map(tuple, rows.collect()), key=repr))
    assert by_size[0] == by_size[1] == by_size[2]
    assert len(by_size[0]) > 50
