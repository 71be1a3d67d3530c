"""The command-line entry point writes a named query's result."""

from __future__ import annotations

import os

import pytest

from quarry.__main__ import main
from tests.conftest import available_dumps, data_dir


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_cli_writes_csv(spark, scratch, capsys):
    out = _local(f"{scratch}/types")
    assert main(["posts_type_counts", data_dir(available_dumps("sf0.001", "sf0.01")[0]), out,
                 "--format", "csv"]) == 0
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".csv"))
    assert text.startswith("post_type,post_count\n")
    assert "Question," in text and "Answer," in text


def test_cli_lists_and_rejects_unknown_queries(capsys):
    assert main(["--list"]) == 0
    assert "users_medal_table" in capsys.readouterr().out.split()
    with pytest.raises(SystemExit):
        main(["no_such_query", "/nowhere", "/nowhere"])
