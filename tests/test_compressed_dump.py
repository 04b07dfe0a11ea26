"""Compressed dumps written and read back, on texts made up here."""

import bz2

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from linkgraph.sinks.compressed_dump import write_compressed_dumps
from linkgraph.sources.compressed_dump import read_compressed_dump, stream_table


def dump(pages, cut=False):
    body = "\n".join(f"<page><title>Ü {i}</title><id>{i}</id>x</page>" for i in range(pages))
    return f"<mediawiki>\n</page>{body}<page>no end<page>same</page>\n<page>same</page>" + ("<page>cut" if cut else "</mediawiki>\n")


@pytest.mark.parametrize("step", [7, 1000])
def test_round_trip_with_pieces_cut_anywhere(spark, tmp_out, step):
    dumps = {"007": dump(25), "b c+%41 d.xml": dump(3, cut=True), "empty.xml": "<mediawiki/>"}
    rows = [(name, k, text[i : i + step]) for name, text in dumps.items() for k, i in enumerate(range(0, len(text), step))]
    folder = f"{tmp_out}/dumps"
    assert write_compressed_dumps(spark.createDataFrame(rows, "dump_file string, chunk_no int, chunk string"), folder, per_stream=10) == 3
    for name, text in dumps.items():
        with open(f"{folder}/{name}.bz2", "rb") as f:
            assert bz2.decompress(f.read()).decode() == text
    assert {(r["dump_file"], r["stream"]) for r in stream_table(spark, folder).collect()} == {("007", 1), ("007", 2), ("007", 3), ("b c+%41 d.xml", 1)}
    want = []
    for name, n in (("007", 25), ("b c+%41 d.xml", 3)):
        records = [f"<page><title>Ü {i}</title><id>{i}</id>x</page>" for i in range(n)] + ["<page>same</page>"] * 2
        want += [(name, i // 10 + 1, r) for i, r in enumerate(records)]
    assert sorted(map(tuple, read_compressed_dump(spark, folder).collect())) == sorted(want)


def test_long_pieces_are_written_few_at_a_time(spark, tmp_out, monkeypatch):
    """The batch size holds while dumps are written, and only then."""
    name, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before, count = spark.conf.get(name), DataFrame.count
    monkeypatch.setattr(DataFrame, "count", lambda df: seen.append(int(spark.conf.get(name))) or count(df))
    write_compressed_dumps(spark.createDataFrame([("a.xml", 0, dump(3))], "dump_file string, chunk_no int, chunk string"), f"{tmp_out}/dumps")
    assert seen and max(seen) <= 100 and spark.conf.get(name) == before
