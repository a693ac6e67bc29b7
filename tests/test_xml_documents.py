"""XML responses: exact text, lists of one, absent fields and damaged documents (all rows made up)."""

import datetime as dt

import pytest

from gridseries.operators.xml_documents import is_xml_document, normalize_xml_responses

POINT = "<point><position>1</position><quantity>2.5</quantity></point>"


def series(name="<name>Plant</name>", points=POINT, code="B01"):
    return (f"<time_series><mkt_psrtype><psr_type>{code}</psr_type><power_system_resources>{name}</power_system_resources>"
            "</mkt_psrtype><quantity_measure_unit_name>MW</quantity_measure_unit_name><period>"
            f"<start>2020-01-01T00:00Z</start><resolution>PT60M</resolution>{points}</period></time_series>")


def rows_of(spark, bodies):
    """Generation rows per body, each the only response of its own unit."""
    frame = spark.createDataFrame(
        [(i, "Z", i, "OK", body, dt.datetime(2024, 1, 1)) for i, body in enumerate(bodies)],
        "response_id long, zone string, year int, fetch_state string, body string, fetched_at timestamp")
    out = {i: [] for i in range(len(bodies))}
    for r in normalize_xml_responses(frame).orderBy("year", "row_index").collect():
        out[r.year].append((r.row_index, r.production_type, r.plant_name, r.quantity, r.timestamp.hour if r.timestamp else None))
    return out


@pytest.mark.parametrize("written, read", [
    ("<name> a &amp; &lt;b&gt; \"q\" 'r' </name>", " a & <b> \"q\" 'r' "), ("<name>one\ntwo&#13;\n three</name>", "one\ntwo\r\n three"),
    ("<name>é \U0001F600</name>", "é \U0001F600"), ("<name/>", ""), ("<name></name>", ""), ("<name>  </name>", "  "),
    ("<name><![CDATA[ <x> ]]></name>", " <x> ")])
def test_text_comes_back_exactly(spark, written, read):
    assert rows_of(spark, [f"<r>{series(written)}</r>"]) == {0: [(0, "Biomass", read, 2.5, 0)]}


def test_absent_and_repeated_elements(spark):
    second = "<point><position>2</position><quantity>x</quantity></point>"
    got = rows_of(spark, [
        f"<r>{series('')}</r>",  # no record has a plant name
        f"<r>{series('')}{series()}</r>",
        f"<r>{series(points=POINT + second + '<point/>')}</r>",
        f"<r><time_series/>{series(code='b01')}{series()}</r>",
        f"<r>{series(points='')}</r>", "<r><time_series/></r>"])
    assert got == {
        0: [], 1: [(0, "Biomass", None, 2.5, 0), (1, "Biomass", "Plant", 2.5, 0)],
        2: [(0, "Biomass", "Plant", 2.5, 0), (1, "Biomass", "Plant", None, 1), (2, "Biomass", "Plant", None, None)],
        3: [(1, "Biomass", "Plant", 2.5, 0)], 4: [], 5: []}


def test_damaged_documents_give_nothing_and_harm_no_other(spark):
    good = f"<r>{series()}</r>"
    bad = [good[:-20], good + "text", good + good, "text" + good, good.replace("</period>", "</period></period>"),
           "<html><body><h1>503</h1></body></html>", "<!DOCTYPE html><html><br></html>", '{"time_series": []}', "", None,
           good.replace("Plant", "&nbsp;")]
    got = rows_of(spark, [good, *bad, '<?xml version="1.0" encoding="UTF-8"?>\n' + good + "\n<!-- end -->\n"])
    assert [i for i, rows in got.items() if rows] == [0, len(bad) + 1]
    checked = spark.createDataFrame([(body,) for body in (good, *bad)], "body string").select(is_xml_document("body"))
    assert [r[0] for r in checked.collect()] == [True] + [body and body.startswith("<html>") or False for body in bad]
