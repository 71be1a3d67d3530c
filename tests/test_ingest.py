"""XML and CSV dump ingest against straightforward single-machine parsers, and hand-made lines."""

from __future__ import annotations

import datetime
import re
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from quarry.plans import ingest
from quarry.schemas import attribute_name, schema
from quarry.sources import csv_dump, xml_dump
from tests.conftest import available_dumps, data_dir, normalise, sort_key

DUMPS = available_dumps("sf0.01", "odd")
XML_ENTITIES = ("users", "badges", "posts", "comments")


def _typed(text, type_name):
    if text is None or text == "":
        return None
    if type_name == "bigint":
        return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63 else None
    if type_name == "timestamp_ntz":
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?", text)
        if not m:
            return None
        frac = (m.group(7) or ".0")[1:7].ljust(6, "0")
        try:
            return datetime.datetime(*map(int, m.groups()[:6]), int(frac))
        except ValueError:
            return None
    if type_name == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    return text


def brute_force_xml(lines, entity):
    """Parse record lines one by one with the standard library's XML parser."""
    fields = [(f.name, f.dataType.simpleString()) for f in schema(entity).fields]
    prefix, suffix = xml_dump.XML_FILES[entity]
    good, rejects = [], []
    for file, line_no, line in lines:
        named = file.startswith(prefix) and file.endswith(suffix)
        if not named or not re.match(r"^\s*<row\s", line):
            continue
        try:
            element = ET.fromstring(line.strip())
            ok = element.tag == "row" and line.rstrip().endswith("/>")
        except ET.ParseError:
            ok = False
        if not ok:
            rejects.append((file, line_no, line))
            continue
        good.append(tuple(_typed(element.attrib.get(attribute_name(n)), t) for n, t in fields))
    return good, rejects


@pytest.mark.parametrize("dump", DUMPS)
@pytest.mark.parametrize("entity", XML_ENTITIES)
def test_xml_ingest_matches_standard_parser(spark, scratch, dump, entity):
    lines_df = spark.read.parquet(f"{data_dir(dump)}/dump_lines.parquet")
    lines = [tuple(r) for r in lines_df.collect()]
    expected_good, expected_rejects = brute_force_xml(lines, entity)
    staged = ingest.ingest_xml(spark, lines_df, entity, scratch)
    got_good = [tuple(normalise(v) for v in r) for r in staged.table.collect()]
    got_rejects = [tuple(r) for r in staged.rejects.collect()]
    assert sorted(got_good, key=sort_key) == sorted(
        [tuple(normalise(v) for v in r) for r in expected_good], key=sort_key
    )
    assert sorted(got_rejects) == sorted(expected_rejects)
    assert staged.table.columns == schema(entity).fieldNames()


# Hand-made dump lines: quoting, entities, padding, bad values and a cut-off line.
FIXTURE_LINES = [
    "﻿<?xml version=\"1.0\" encoding=\"utf-8\"?>",
    "<posts>",
    '  <row Id="1" PostTypeId="1" CreationDate="2015-01-02T03:04:05.678" Score="5" '
    'Body="a, &quot;b&quot;&#xA;&amp;lt; é" Tags="&lt;c++&gt;&lt;sql&gt;" />',
    '  <row Score="7" Id="2" Title="  padded " Unknown="ignored" />',
    '  <row Id="3" Score="" Title="" />',
    '  <row Id="4" Score="many" Title="kept" />',
    '  <row Id="5" Title="cut off',
    '  <row Id="6" PostTypeId="1" Score="1" Body="see ?ParentId=77 here" />',
    '  <row Id="7" Score="2" Score="3" />',
    '  <row\tId="8"\tTitle="tab\tinside " />',
    '  <row Id="9" /><row Id="10" />',
    '  <row Id="11" Title="a > b" />',
    "</posts>",
]


def test_ingest_fixture(spark, scratch):
    lines = spark.createDataFrame(
        [("Posts-001.xml", i + 1, line) for i, line in enumerate(FIXTURE_LINES)],
        "file string, line_no bigint, line string",
    )
    staged = ingest.ingest_xml(spark, lines, "posts", scratch)
    rows = {r["id"]: r for r in staged.table.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6, 8, 11]
    assert rows[8]["title"] == "tab\tinside "
    assert rows[11]["title"] == "a > b"
    assert rows[1]["tags"] == "<c++><sql>"
    assert rows[1]["body"] == 'a, "b"\n&lt; é'
    assert rows[1]["creation_date"] == datetime.datetime(2015, 1, 2, 3, 4, 5, 678000)
    assert rows[2]["score"] == 7 and rows[2]["title"] == "  padded "
    assert rows[3]["score"] is None and rows[3]["title"] is None
    assert rows[4]["score"] is None and rows[4]["title"] == "kept"
    assert rows[6]["parent_id"] is None and rows[6]["score"] == 1
    rejects = sorted(r["line_no"] for r in staged.rejects.collect())
    assert rejects == [7, 9, 11]


def brute_force_csv(lines):
    """Split each file's text into records and fields with a character state machine."""
    by_file = {}
    for file, line_no, line in sorted(lines, key=lambda r: (r[0], r[1])):
        by_file.setdefault(file, []).append((line_no, line))
    out = []
    for file, numbered in by_file.items():
        i = 0
        while i < len(numbered):
            start_no, text = numbered[i]
            quotes = text.count('"')
            while quotes % 2 == 1 and i + 1 < len(numbered):
                i += 1
                text += "\n" + numbered[i][1]
                quotes += numbered[i][1].count('"')
            i += 1
            if text == "":
                continue
            fields, value, quoted, inside, j = [], "", False, False, 0
            while j < len(text):
                ch = text[j]
                if inside:
                    if ch == '"' and j + 1 < len(text) and text[j + 1] == '"':
                        value += '"'
                        j += 1
                    elif ch == '"':
                        inside = False
                    else:
                        value += ch
                elif ch == ",":
                    fields.append(value if (quoted or value) else None)
                    value, quoted = "", False
                elif ch == '"' and value == "" and not quoted:
                    inside, quoted = True, True
                else:
                    value += ch
                j += 1
            fields.append(value if (quoted or value) else None)
            for position, v in enumerate(fields):
                out.append((file, start_no, position, v))
    return out


@pytest.mark.parametrize("dump", DUMPS)
def test_csv_fields_match_state_machine(spark, dump):
    lines_df = spark.read.parquet(f"{data_dir(dump)}/dump_lines.parquet").where(
        F.col("file").endswith(".csv")
    )
    expected = brute_force_csv([tuple(r) for r in lines_df.collect()])
    got = [tuple(r) for r in ingest.csv_line_parse(lines_df).collect()]
    assert sorted(got, key=sort_key) == sorted(expected, key=sort_key)


def test_csv_records_do_not_depend_on_chunking(spark):
    # Made-up CSV lines for the test, with quoted commas, doubled quotes and line breaks.
    text = [
        '"1","a, ""b""","7"',
        '"2",,',
        "",
        '"3","starts',
        "",
        'continues","x"',
        "4,bare,",
        '"5","",""',
        '"6","one\ntwo"',
    ]
    rows = []
    for piece in text:
        for line in piece.split("\n"):
            rows.append(("T.csv", len(rows) + 1, line))
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    whole = sorted(tuple(r) for r in csv_dump.csv_records(lines).collect())
    for chunk in (1, 2, 3, 5):
        assert sorted(tuple(r) for r in csv_dump.csv_records(lines, chunk_lines=chunk).collect()) == whole
    fields = {(r["line_no"], r["position"]): r["value"] for r in csv_dump.csv_fields(lines).collect()}
    assert fields[(1, 1)] == 'a, "b"'
    assert fields[(2, 1)] is None and fields[(2, 2)] is None
    assert fields[(4, 1)] == "starts\n\ncontinues"
    assert fields[(7, 0)] == "4" and fields[(7, 2)] is None
    assert fields[(8, 1)] == "" and fields[(8, 2)] == ""
    assert fields[(9, 1)] == "one\ntwo"
    assert (3, 0) not in fields


def test_posts_dump_to_csv_round_trips(spark, scratch):
    dump = DUMPS[0]
    lines_df = spark.read.parquet(f"{data_dir(dump)}/dump_lines.parquet")
    records = [r["record"] for r in ingest.posts_dump_to_csv(spark, lines_df, scratch).collect()]
    staged = spark.read.parquet(f"{scratch}/ingest").where("status = 'good'")
    assert len(records) == staged.count() > 0
    rows = []
    for record in records:
        for line in record.split("\n"):
            rows.append(("P.csv", len(rows) + 1, line))
    back_lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    fields = {i: (f.name, f.dataType) for i, f in enumerate(schema("posts").fields)}
    back = csv_dump.positional(csv_dump.csv_records(back_lines), fields).drop("file", "line_no")
    # The CSV form keeps times to the millisecond.
    millis = [
        F.date_trunc("millisecond", F.col(f.name)).cast("timestamp_ntz").alias(f.name)
        if f.dataType.simpleString() == "timestamp_ntz" else F.col(f.name)
        for f in schema("posts").fields
    ]
    expected = staged.select(*millis)
    assert sorted(map(tuple, back.collect()), key=sort_key) == sorted(
        map(tuple, expected.collect()), key=sort_key
    )


def test_attribute_names_match_exactly(spark):
    # Made-up lines whose attribute names differ from known ones only in letter case.
    rows = [
        ("Posts-1.xml", 1, '  <row id="5" Score="3" SCORE="4" />'),
        ("Posts-1.xml", 2, """  <row Id="6" score="7" Body="x='y' &amp; id=&quot;9&quot;" />"""),
        ("Posts-1.xml", 3, '  <row Id="8" Score="2" id="9" />'),
    ]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    table = xml_dump.parse_entity_lines(lines, "posts").select("line_no", "ok", "id", "score", "body")
    got = {r["line_no"]: (r["ok"], r["id"], r["score"], r["body"]) for r in table.collect()}
    assert got[1] == (True, None, 3, None)
    assert got[2] == (True, 6, None, "x='y' & id=\"9\"")
    assert got[3] == (True, 8, 2, None)
