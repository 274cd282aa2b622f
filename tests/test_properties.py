"""Property tests: render-then-ingest is the identity; results do not depend on partitioning."""

from __future__ import annotations

import re
from xml.sax.saxutils import escape

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantlake.operators import normalize, ordered
from grantlake.operators.rollup import grant_rollup
from grantlake.schemas import COMPONENT_XML_FIELDS, GRANT_XML_FIELDS
from grantlake.sources import xml_files
from grantlake.sources.tables import with_required_columns
from tests.test_xml import NS, corpus, document

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up values shaped like registry fields after cleaning: no outer white
# space, no control characters; markup characters and accents allowed.
text_value = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("abcXYZ019 &<>\"'àé¼-./")), min_size=1, max_size=12)
    .map(str.strip)
    .filter(bool),
)
amount = st.one_of(st.integers(-10**6, 10**7).map(str), st.sampled_from(["1e3", "12.5", "abc", "1.000,50", ""]))
date = st.one_of(st.none(), st.sampled_from(["2022-01-01", "2016-12-31", "9999-99-99", "2021", "01/02/2020"]))


@st.composite
def grant(draw):
    values = {f: draw(text_value) for f in GRANT_XML_FIELDS}
    values["DATA_CONCESSIONE"] = draw(date)
    comps = []
    for _ in range(draw(st.integers(0, 3))):
        comp = {f: draw(text_value) for f in COMPONENT_XML_FIELDS}
        comp["instruments"] = [
            {"COD_STRUMENTO": draw(text_value), "ELEMENTO_DI_AIUTO": draw(amount), "IMPORTO_NOMINALE": draw(amount)}
            for _ in range(draw(st.integers(0, 3)))
        ]
        comps.append(comp)
    values["components"] = comps
    return values


def element(name, value):
    return "" if value is None else f"<{name}>{escape(value)}</{name}>"


def render(grants):
    out = []
    for g in grants:
        parts = [element(f, g[f]) for f in GRANT_XML_FIELDS]
        comps = []
        for c in g["components"]:
            insts = "".join(
                "<STRUMENTO_AIUTO>" + "".join(element(k, v) for k, v in i.items()) + "</STRUMENTO_AIUTO>"
                for i in c["instruments"]
            )
            comps.append(
                "<COMPONENTE_AIUTO>" + "".join(element(f, c[f]) for f in COMPONENT_XML_FIELDS)
                + f"<STRUMENTI_AIUTO>{insts}</STRUMENTI_AIUTO></COMPONENTE_AIUTO>"
            )
        parts.append(f"<COMPONENTI_AIUTO>{''.join(comps)}</COMPONENTI_AIUTO>")
        out.append("<AIUTO>" + "".join(parts) + "</AIUTO>")
    return document("\n".join(out))


def to_number(v):
    return float(v) if re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", v) else 0.0


@SETTINGS
@given(st.lists(grant(), min_size=1, max_size=5))
def test_render_then_ingest_is_identity(spark, grants):
    parsed = xml_files.parse(corpus(spark, {"g.xml": render(grants)}), NS)
    got_g = [tuple(r[f] for f in GRANT_XML_FIELDS) for r in normalize.grants(parsed).collect()]
    want_g = [tuple(g[f] for f in GRANT_XML_FIELDS) for g in grants]
    assert sorted(got_g, key=repr) == sorted(want_g, key=repr)
    got_i = sorted(
        ((r.COD_STRUMENTO, r.ELEMENTO_DI_AIUTO, r.IMPORTO_NOMINALE) for r in normalize.instruments(parsed).collect()),
        key=repr,
    )
    want_i = sorted(
        ((i["COD_STRUMENTO"], to_number(i["ELEMENTO_DI_AIUTO"]), to_number(i["IMPORTO_NOMINALE"]))
         for g in grants for c in g["components"] for i in c["instruments"]),
        key=repr,
    )
    assert got_i == want_i
    assert normalize.components(parsed).count() == sum(len(g["components"]) for g in grants)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.floats(0, 1e6, allow_nan=False)), min_size=1, max_size=20))
def test_rollup_totals_equal_instrument_totals_with_unique_keys(spark, instruments):
    # One grant per key, one component per grant, instruments spread over them.
    grants = [(f"M{k}", f"C{k}", 2022) for k in range(4)]
    a = with_required_columns(spark.createDataFrame(grants, "CAR string, COR string, ANNO int"), "aiuti")
    c = with_required_columns(
        spark.createDataFrame([(f"K{k}", f"M{k}", f"C{k}", 2022) for k in range(4)],
                              "ID_COMPONENTE_AIUTO string, CAR_AIUTO string, COR_AIUTO string, ANNO int"),
        "componenti",
    )
    s = with_required_columns(
        spark.createDataFrame([(f"K{k}", v, v, 2022) for k, v in instruments],
                              "ID_COMPONENTE_AIUTO string, IMPORTO_NOMINALE double, ELEMENTO_DI_AIUTO double, ANNO int"),
        "strumenti",
    )
    rolled = grant_rollup(a, c, s).agg(F.sum("IMPORTO_NOMINALE_TOTALE")).first()[0]
    assert abs(rolled - sum(v for _, v in instruments)) <= 1e-6 * max(1.0, rolled)


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 9)), min_size=1, max_size=60),
    st.sampled_from([1, 3, 8]),
)
def test_positions_do_not_depend_on_partitions(spark, rows, partitions):
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g string, v int, i int")
    out = ordered.running_totals(df, ["g"], [F.col("v").asc(), F.col("i").asc()], ["v"], num_partitions=partitions)
    got = {r.i: (r._pos, r._run_v) for r in out.collect()}
    for g in {g for g, _ in rows}:
        members = sorted((v, i) for i, (gg, v) in enumerate(rows) if gg == g)
        running = 0
        for pos, (v, i) in enumerate(members, 1):
            running += v
            assert got[i] == (pos, running)
