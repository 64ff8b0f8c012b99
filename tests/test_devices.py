"""Device-line functions: the list parser against a direct Python reading of the rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of, spark_rows
from tidemark.plans import devices
from tidemark.session import run_folder


def parse_line(text):
    """The parsing rules spelled out step by step; None when the line is quarantined."""
    if text is None or text == "":
        return None
    tokens = text.split(",")
    while tokens and tokens[-1] == "":
        tokens.pop()
    total = 0
    for tok in tokens:
        i, j = 0, len(tok)
        while i < j and ord(tok[i]) <= 0x20:
            i += 1
        while j > i and ord(tok[j - 1]) <= 0x20:
            j -= 1
        t = tok[i:j]
        sign = 1
        if t[:1] in ("+", "-"):
            sign = -1 if t[0] == "-" else 1
            t = t[1:]
        if not t or not all(ch.isdecimal() for ch in t):
            return None
        v = sign * int("".join(str(int(ch)) for ch in t))
        if not -(2**31) <= v <= 2**31 - 1:
            return None
        total += v
    return total


# Made-up lines covering the edge cases of the format.
EDGE_LINES = [
    (1, "1,2,3,4,5"), (2, ",,,"), (3, ""), (4, None), (5, " 7 ,\t8"), (6, "1,,2"), (7, "x7"), (8, "1.5"),
    (9, "１２,3"), (10, "--2"), (11, "2147483647,1"), (12, "2147483648"), (13, "-2147483648"), (14, "5,  ,"),
    (15, "5,,"), (16, "+4"), (17, "٣,4"), (18, " "), (19, "99999999999999999999999"),
]


def test_edge_lines(spark):
    df = spark.createDataFrame(EDGE_LINES, "line_id bigint, csv_values string")
    parsed = devices.parse_lines(df).where("valid").select("line_id", "total")
    want = [(i, parse_line(t)) for i, t in EDGE_LINES if parse_line(t) is not None]
    assert spark_rows(parsed)[1] == rows_of(want)
    assert dict(want)[1] == 15 and dict(want)[2] == 0 and dict(want)[9] == 15


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_delimited_sum_lines(spark, request, which):
    root = request.getfixturevalue(which)
    lines = pq.read_table(os.path.join(root, "counter_lines.parquet"), columns=["line_id", "csv_values"]).to_pylist()
    want = [(r["line_id"], parse_line(r["csv_values"])) for r in lines if parse_line(r["csv_values"]) is not None]
    cols, got = spark_rows(devices.delimited_sum_lines(spark, root))
    assert cols == ["line_id", "total"]
    assert got == rows_of(want)


def test_unparsed_lines_are_kept_aside(spark):
    # Made-up lines: a last token of only a line break is not empty, so its line has no sum.
    lines = spark.createDataFrame([(1, "5,,"), (2, "5,\n"), (3, "x")], "line_id long, csv_values string")
    aside = f"{run_folder(spark, 'test_sum_lines')}/quarantine"
    assert [tuple(r) for r in devices.sum_lines(lines, aside).collect()] == [(1, 5)]
    assert sorted(tuple(r) for r in spark.read.parquet(aside).collect()) == [(2, "5,\n"), (3, "x")]
