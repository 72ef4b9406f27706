"""Round trips of the text formats, with awkward lines."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml.linalg import Vectors

from demandkit.sources import files


def _write(tmp: str, name: str, text: str) -> str:
    path = os.path.join(tmp, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_delimited_glob_and_padding(spark):
    tmp = tempfile.mkdtemp(prefix="files-")
    _write(tmp, "a.tsv", "h1\t 12.5\tx\"y\nh2\t3\t\n")
    _write(tmp, "b.tsv", "h3\t4.0\tz\n")
    df = files.read_delimited(spark, os.path.join(tmp, "*.tsv"), "k string, v double, s string")
    rows = sorted(map(tuple, df.collect()))
    assert rows == [("h1", 12.5, 'x"y'), ("h2", 3.0, None), ("h3", 4.0, "z")]


def test_failfast_rejects_bad_number(spark):
    tmp = tempfile.mkdtemp(prefix="files-")
    # A deliberately malformed line, made up for the test.
    path = _write(tmp, "bad.tsv", "h1\tnot-a-number\n")
    with pytest.raises(Exception):
        files.read_delimited(spark, path, "k string, v double", mode="FAILFAST").collect()


def test_numeric_csv(spark):
    tmp = tempfile.mkdtemp(prefix="files-")
    path = _write(tmp, "n.csv", "1.0,2.0,0\n3.5,-1,1\n")
    df = files.read_numeric_csv(spark, path, 2)
    assert df.columns == ["f0", "f1", "label"]
    assert sorted(map(tuple, df.collect())) == [(1.0, 2.0, 0.0), (3.5, -1.0, 1.0)]


def test_vectors_drop_header_and_blank_lines(spark):
    tmp = tempfile.mkdtemp(prefix="files-")
    path = _write(tmp, "v.txt", "Channel\tRegion\tFresh\n1\t2\t3\n\n  4 5\t 6  \n")
    got = [list(r["features"]) for r in files.read_vectors(spark, path, header_marker="Channel").collect()]
    assert sorted(got) == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]]


def test_libsvm_round_trip(spark):
    tmp = tempfile.mkdtemp(prefix="files-")
    df = spark.createDataFrame([(1.0, Vectors.sparse(4, [0, 3], [1.5, -2.0])), (0.0, Vectors.dense([0.0, 1.0, 0.0, 0.0]))],
                               ["label", "features"])
    out = os.path.join(tmp, "svm")
    files.write_libsvm(df, out)
    back = files.read_libsvm(spark, out, 4)
    assert sorted((r["label"], tuple(r["features"].toArray())) for r in back.collect()) == [
        (0.0, (0.0, 1.0, 0.0, 0.0)), (1.0, (1.5, 0.0, 0.0, -2.0))]


def test_lines_quote_commas_and_quotes(spark):
    tmp = tempfile.mkdtemp(prefix="files-")
    df = spark.createDataFrame([("a,b", 'say "hi"', None, 17.4)], "x string, y string, z string, p double")
    out = os.path.join(tmp, "lines")
    files.write_lines(df, out)
    assert [r["value"] for r in spark.read.text(out).collect()] == ['"a,b","say ""hi""",,17.4']


def test_flight_csv_empty_cells_become_zero(spark):
    from demandkit.sources import flights
    tmp = tempfile.mkdtemp(prefix="files-")
    # Two made-up flight lines: a cancelled one with empty times, and one with an empty last field.
    _write(tmp, "f.csv", "3,5,A4,N1,,1,AAA,2,BBB,630,,,811,,,101,491\n"
                         "4,6,B2,,77,1,AAA,2,BBB,700,705,5,900,910,10,120,\n")
    raw = flights.read_flights_csv(spark, os.path.join(tmp, "f.csv"))
    rows = sorted(map(tuple, flights.zero_filled(raw).collect()))
    assert rows[0][:5] == ("3", "5", "A4", "N1", 0) and rows[0][10] == 0.0 and rows[0][16] == 491
    assert rows[1][3] is None and rows[1][16] == 0 and rows[1][11] == 5.0
