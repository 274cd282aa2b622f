"""Delivery audits against brute-force versions computed in plain Python on the same files."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
from collections import Counter
from xml.dom import minidom

import duckdb
import pytest

from grantlake.plans import deliveries
from tests.test_xml import _FORBIDDEN, NS, _child, _children, _value

NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


@pytest.fixture(scope="module")
def delivered(sf_medium):
    path = os.path.join(sf_medium, "aid_files.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(f"SELECT path, modification_time, size_bytes, content FROM read_parquet('{path}')").fetchall()


def parsed_records(files):
    """(path, record element) for every record of every .xml file that parses."""
    for path, _, _, content in files:
        if not path.endswith(".xml"):
            continue
        try:
            doc = minidom.parseString(_FORBIDDEN.sub(b"", content or b""))
        except Exception:
            continue
        for rec in doc.getElementsByTagNameNS(NS, "AIUTO"):
            yield path, rec


def real_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text[:10]):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def year(text):
    return int(text[:4]) if text is not None and re.fullmatch(r"[0-9]{4}", text[:4]) else 0


def test_duplicate_file_deliveries(spark, sf_medium, delivered):
    groups = {}
    for path, mtime, size, content in delivered:
        if size:
            groups.setdefault(hashlib.sha256(content).hexdigest(), []).append((mtime, path))
    want = set()
    for sha, members in groups.items():
        if len(members) >= 2:
            first = min(members)[1]
            for mtime, path in members:
                want.add((path, sha, len(members), first))
    got = {(r.path, r.content_sha256, r.copies, r.first_path) for r in deliveries.duplicate_file_deliveries(spark, sf_medium).collect()}
    assert got == want


def test_invalid_amount_audit(spark, sf_medium, delivered):
    want = Counter()
    for path, rec in parsed_records(delivered):
        cor = _value(rec, "COR")
        wrapper = _child(rec, "COMPONENTI_AIUTO")
        for comp in _children(wrapper, "COMPONENTE_AIUTO") if wrapper is not None else []:
            cid = _value(comp, "ID_COMPONENTE_AIUTO")
            iw = _child(comp, "STRUMENTI_AIUTO")
            for inst in _children(iw, "STRUMENTO_AIUTO") if iw is not None else []:
                for field in ("ELEMENTO_DI_AIUTO", "IMPORTO_NOMINALE"):
                    raw = _value(inst, field)
                    if raw is None or not NUMBER.fullmatch(raw):
                        want[(path, cor, cid, field, raw)] += 1
    got = Counter(tuple(r) for r in deliveries.invalid_amount_audit(spark, sf_medium).collect())
    assert sum(want.values()) > 0
    assert got == want


def test_invalid_date_audit(spark, sf_medium, delivered):
    want = Counter()
    for path, rec in parsed_records(delivered):
        date = _value(rec, "DATA_CONCESSIONE")
        if real_date(date) is None:
            want[(path, _value(rec, "COR"), date, year(date))] += 1
    got = Counter(tuple(r) for r in deliveries.invalid_date_audit(spark, sf_medium).collect())
    assert sum(want.values()) > 0
    assert got == want


@pytest.mark.parametrize("lag_days", [0, 90])
def test_late_file_deliveries(spark, sf_medium, delivered, lag_days):
    arrivals = {path: mtime for path, mtime, _, _ in delivered}
    latest = {}
    for path, rec in parsed_records(delivered):
        d = real_date(_value(rec, "DATA_CONCESSIONE"))
        if d is not None:
            latest[path] = max(latest.get(path, d), d)
    want = set()
    for path, d in latest.items():
        arrival = arrivals[path].astimezone(dt.timezone.utc).date()
        if (arrival - d).days > lag_days:
            want.add((path, d, (arrival - d).days))
    got = {(r.path, r.latest_concession, r.lag_days) for r in deliveries.late_file_deliveries(spark, sf_medium, lag_days).collect()}
    assert got == want


GRANT_FIELDS = [
    "CAR", "TITOLO_MISURA", "DES_TIPO_MISURA", "BASE_GIURIDICA_NAZIONALE", "CODICE_FISCALE_BENEFICIARIO",
    "DENOMINAZIONE_BENEFICIARIO", "TITOLO_PROGETTO", "DESCRIZIONE_PROGETTO", "CUP", "REGIONE_BENEFICIARIO",
    "DES_TIPO_BENEFICIARIO", "COR", "DATA_CONCESSIONE",
]


def delivered_grants(files):
    """(arrival, path, order in file, grant row in stored layout) for every parsed record."""
    arrivals = {path: mtime for path, mtime, _, _ in files}
    counters = Counter()
    for path, rec in parsed_records(files):
        counters[path] += 1
        values = [_value(rec, f) for f in GRANT_FIELDS]
        date = values[GRANT_FIELDS.index("DATA_CONCESSIONE")]
        yield arrivals[path], path, counters[path], tuple(values + [year(date), path.rsplit("/", 1)[-1]])


def stored_grants(root):
    path = os.path.join(root, "aiuti.parquet")
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{path}')").fetchall()


def test_concession_upsert(spark, sf_medium, delivered):
    from grantlake.plans import maintenance

    cor_at = GRANT_FIELDS.index("COR")
    winners, without_cor = {}, []
    for arrival, path, order, row in delivered_grants(delivered):
        if row[cor_at] is None:
            without_cor.append(row)
        elif row[cor_at] not in winners or (arrival, path, order) > winners[row[cor_at]][0]:
            winners[row[cor_at]] = ((arrival, path, order), row)
    kept_stored = [r for r in stored_grants(sf_medium) if r[cor_at] is None or r[cor_at] not in winners]
    want = Counter([row for _, row in winners.values()] + without_cor + kept_stored)
    got = Counter(tuple(r) for r in maintenance.concession_upsert(spark, sf_medium).collect())
    assert got == want


def test_year_partition_replace(spark, sf_medium, delivered):
    from grantlake.plans.maintenance import replace_delivered_years
    from grantlake.session import job_folder
    from grantlake.sinks.parquet import write_table_replacing_all
    from grantlake.sources.tables import read_table

    dataset = job_folder(spark, "year-replace-test")
    for table in ("aiuti", "componenti", "strumenti"):
        write_table_replacing_all(read_table(spark, sf_medium, table), f"{dataset}/{table}", table)
    replace_delivered_years(deliveries.read_deliveries(spark, sf_medium), dataset, deliveries.DELIVERY_NAMESPACE)

    new_rows = [row for _, _, _, row in delivered_grants(delivered)]
    new_years = {row[13] for row in new_rows}
    want = Counter(new_rows + [r for r in stored_grants(sf_medium) if r[13] not in new_years])
    got = Counter(tuple(r) for r in read_table(spark, dataset, "aiuti").collect())
    assert got == want
