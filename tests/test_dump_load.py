"""Loading named dump files into typed tables. The files are made up for the tests."""

from __future__ import annotations

import os

import pytest

from quarry.plans.dump_load import (
    PUBLISHED_FILES,
    load_dump,
    loaded_table,
    published_files,
    rejected_records,
)

FILES = {
    "Users.xml": '﻿<?xml version="1.0"?>\n<users>\n  <row Id="1" DisplayName="Ann" />\n'
                 '  <row DisplayName="no id" Age="n/a" />\n  <row Id="2" DisplayName="cut of\n</users>\n',
    "Badges.xml": '<badges>\n  <row Id="5" Id="6" />\n  <row Id="7" Class="3" TagBased="False" />\n</badges>',
    "Posts.xml": "",
    "Comments.xml": '<row Id="9" Text="a\tb" />\n<row Id="9" Text="a\tb" />\n',
    "tags-1.csv": '"1","c++","12",,\n\n"x","sql",,"",3\n',
    "posttag.csv": "",
    "post history.csv": '1,10,2,2015-01-02T03:04:05.678,g,-1,,"a ""b""","one\rtwo\n\nthree, four"\n'
                        '2,10,5,,g,,,,""\n',
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_named_files_become_typed_tables_and_rejects(spark, scratch, folder):
    report = {r["table_name"]: tuple(r)[1:] for r in load_dump(spark, published_files(folder), scratch).collect()}
    assert report == {
        "users": (2, 1, 1), "badges": (1, 0, 1), "posts": (0, 0, 0), "comments": (2, 0, 0),
        "tags": (2, 1, 0), "post_tags": (0, 0, 0), "post_history": (2, 0, 0),
    }
    assert set(report) == set(PUBLISHED_FILES)
    text = [row["text"] for row in loaded_table(spark, scratch, "post_history").orderBy("id").collect()]
    assert text == ["one\rtwo\n\nthree, four", ""]
    tags = [tuple(row) for row in loaded_table(spark, scratch, "tags").orderBy("tag_name").collect()]
    assert tags == [(1, "c++", 12, None, None), (None, "sql", None, None, 3)]
    reject = rejected_records(spark, scratch, "users").first()
    assert os.path.basename(reject["file"]) == "Users.xml" and "cut of" in reject["line"]


def test_a_name_without_a_file_stops_the_load(spark, scratch, folder):
    files = published_files(folder) | {"tags": f"{folder}/tags-2.*"}
    with pytest.raises(FileNotFoundError, match="tags-2"):
        load_dump(spark, files, scratch)
    with pytest.raises(FileNotFoundError, match="users"):
        loaded = {"users": f"{folder}/none/Users.xml"}
        load_dump(spark, loaded, scratch)


def test_files_of_one_name_in_several_folders_stay_apart(spark, scratch, tmp_path):
    for part, text in (("a", '1,"open\nquote",,,\n'), ("b", '2,"x""",,,\n3,y,,,\n')):
        (tmp_path / part).mkdir()
        (tmp_path / part / "tags-1.csv").write_text(text)
    load_dump(spark, {"tags": f"{tmp_path}/*/tags-1.csv"}, scratch)
    names = [row["tag_name"] for row in loaded_table(spark, scratch, "tags").orderBy("id").collect()]
    assert names == ["open\nquote", 'x"', "y"]
