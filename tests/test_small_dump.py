"""A small XML dump end to end: records, pages, edges, N, ranks and reports.

The last record is cut off on purpose, as a dump file that stops mid-record.
"""

import os

import pytest
from pyspark.sql import functions as F
from linkgraph.operators import rank as R
from linkgraph.operators import wikitext as W
from linkgraph.plans import rank_job
from linkgraph.sources import dump as D

SMALL_DUMP = """<mediawiki>
<siteinfo><sitename>[[Ignored]]</sitename></siteinfo>
<page><title>A</title><revision><text xml:space="preserve">[[B]] [[B|again]]
[[C c#History]] [[Missing]] [[Category:X]]</text></revision></page>
<page><title>B</title><revision><text>[[A]] [D]</text></revision></page>
<page><title>C c</title><revision><text>[[A]] [[C c]] [http://example.org x]</text></revision></page>
<page><title>D</title><revision><text>No links.</text></revision></page>
<page><title>E</title><revision><text>#REDIRECT [[A]]</text></revision></page>
<page><title>F</title><revision><text xml:space="preserve" /></revision></page>
<page><title>Talk:A</title><revision><text>[[A]]</text></revision></page>
<page><title>Cut</title><revision><text>[[A]]</text>
"""

EXPECTED_ADJACENCY = {
    "A": ["B", "B", "C_c", "Missing"],
    "B": ["A", "D"],
    "C_c": ["A", "C_c"],
    "E": ["A"],
}

# page -> (round 1, round 2, round 8)
EXPECTED_RANKS = {
    "A": (0.4625, 0.214140625, 0.1777268513),
    "B": (0.14375, 0.2340625, 0.1156421471),
    "C_c": (0.196875, 0.219453125, 0.1354781401),
    "E": (0.0375, 0.0375, 0.0375),
}
EXPECTED_TOTALS = {0: 1.0, 1: 0.840625, 2: 0.70515625, 8: 0.4663471385}


def chunk_rows(text, cuts, name="dump-00000.xml"):
    bounds = [0, *sorted(set(cuts)), len(text)]
    return [(name, i, text[a:b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def chunks_df(spark, rows):
    return spark.createDataFrame(rows, "dump_file string, chunk_no int, chunk string")


def write_file(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_records_from_file(spark, tmp_out):
    path = write_file(tmp_out, "dump-00000.xml", SMALL_DUMP)
    records = D.read_tagged_records(spark, path)
    rows = [r["record"] for r in records.collect()]
    assert len(rows) == 7
    assert all(r.startswith("<page>") and r.endswith("</page>") for r in rows)
    assert {r["dump_file"] for r in records.collect()} == {"dump-00000.xml"}


@pytest.mark.parametrize(
    "cuts",
    [
        [],
        [70, 140, 200],
        # cut inside start tags, end tags, a title, a link and an entity-free body
        [SMALL_DUMP.index("<page>") + 3, SMALL_DUMP.index("</page>") + 2,
         SMALL_DUMP.index("<title>B") + 9, SMALL_DUMP.index("[[C c") + 3],
        list(range(1, len(SMALL_DUMP), 7)),
        list(range(1, len(SMALL_DUMP), 40)),
    ],
)
def test_records_from_chunks_any_cut(spark, cuts):
    want = sorted(
        "<page>" + p.split("</page>")[0] + "</page>" for p in SMALL_DUMP.split("<page>")[1:] if "</page>" in p
    )
    got = sorted(r["record"] for r in D.records_from_chunks(chunks_df(spark, chunk_rows(SMALL_DUMP, cuts))).collect())
    assert got == want


def test_ranks_and_totals(spark):
    records = D.records_from_chunks(chunks_df(spark, chunk_rows(SMALL_DUMP, [])))
    graph = R.prepare_from_edges(W.edges_from_records(records))
    assert graph.n == 4
    snaps = R.iterate(graph, 8, snapshots=[0, 1, 2, 8])
    for i, k in enumerate([1, 2, 8]):
        got = {r["page"]: r["rank"] for r in snaps[k].collect()}
        assert set(got) == set(EXPECTED_RANKS)
        for page, ranks in EXPECTED_RANKS.items():
            assert got[page] == pytest.approx(ranks[i], abs=1e-9), (k, page)
    for k, total in EXPECTED_TOTALS.items():
        assert snaps[k].agg(F.sum("rank")).first()[0] == pytest.approx(total, abs=1e-9)


def test_whole_job_writes_its_outputs(spark, tmp_out):
    path = write_file(tmp_out, "dump-00000.xml", SMALL_DUMP)
    out = os.path.join(tmp_out, "result")
    result = rank_job.run(spark, path, out)
    assert result.n == 4
    assert all(df.count() == 0 for df in result.reports.values())  # 5/N = 1.25
    outlink = spark.read.text(os.path.join(out, "outlink")).collect()
    assert [r.value for r in outlink] == ["A\tB B C_c Missing", "B\tA D", "C_c\tA C_c", "E\tA"]
    assert [r.value for r in spark.read.text(os.path.join(out, "n")).collect()] == ["N=\t4"]
    assert sorted(os.listdir(out)) == ["iter1", "iter8", "n", "outlink"]


def test_other_tags(spark, tmp_out):
    text = SMALL_DUMP.replace("<page>", "<doc>").replace("</page>", "</doc>")
    path = write_file(tmp_out, "docs.xml", text)
    records = D.read_tagged_records(spark, path, "<doc>", "</doc>")
    assert records.count() == 7
    by_chunks = D.records_from_chunks(chunks_df(spark, chunk_rows(text, [50, 51, 52])), "<doc>", "</doc>")
    assert sorted(r.record for r in by_chunks.collect()) == sorted(r.record for r in records.collect())


def test_command_line_parameters(spark, tmp_out):
    path = write_file(tmp_out, "dump-00000.xml", SMALL_DUMP)
    out = os.path.join(tmp_out, "custom")
    result = rank_job.main([
        path, "--out", out, "--damping", "0.5", "--iterations", "3", "--snapshots", "1,3",
        "--factor", "1.0", "--keep-ties",
    ])
    assert result.n == 4
    assert sorted(os.listdir(out)) == ["iter1", "iter3", "n", "outlink"]
    # the report of round 3 holds the pages at or above 1/N of a run with the same parameters
    graph = R.prepare_from_edges(W.edges_from_records(D.read_tagged_records(spark, path)))
    want = R.iterate(graph, 3, damping=0.5, snapshots=[3])[3]
    kept = sorted(r.page for r in want.collect() if r.rank >= 1.0 / 4)
    lines = [r.value for r in spark.read.text(os.path.join(out, "iter3")).collect()]
    assert sorted(line.split("\t")[0] for line in lines) == kept
    ranks = [float(line.split("\t")[1]) for line in lines]
    assert ranks == sorted(ranks, reverse=True)
