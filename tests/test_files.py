"""Exchange files keep ids, text and nulls through a round trip."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from papergraph.operators import papers as P
from papergraph.operators import similarity as S
from papergraph.operators.records import RECORD_SCHEMA
from papergraph.plans.dump import import_dump

TRICKY_IDS = ["1901.00010", "0704.0001", "cs/0701005"]


def test_dump_import_sets_bad_lines_aside(spark, scratch):
    """Invented records: each bad line breaks one rule."""
    good = [{"id": i, "title": 'A "quoted", title\nwith a break ', "categories": "cs.LG", "extra": 1,
             "versions": [{"version": "v1", "created": "Mon, 2 Apr 2007 19:18:42 GMT"}, {"version": None}],
             "update_date": "2007-04-02", "authors_parsed": [["Ä", "B", ""], []], "abstract": None} for i in TRICKY_IDS]
    good.append({"id": "1901.00011"})
    bad = {'{"id": "9999.00001", "title": ': "not_json", "": "not_json", "[1]": "not_object", "null": "not_object",
           '{"id": 1901.1}': "bad_id", '{"title": "x"}': "bad_id", '{"id": ""}': "bad_id",
           '{"id": "a", "title": 5}': "bad_title", '{"id": "a", "versions": "v1"}': "bad_versions",
           '{"id": "a", "versions": [{"version": 1}]}': "bad_versions",
           '{"id": "a", "authors_parsed": ["A"]}': "bad_authors_parsed",
           '{"id": "a", "authors_parsed": [["A", 2]]}': "bad_authors_parsed",
           '{"id": "a", "update_date": "2021-02-30"}': "bad_update_date",
           '{"id": "a", "update_date": 20210203}': "bad_update_date"}
    os.makedirs(f"{scratch}/dump")
    with open(f"{scratch}/dump/part.json", "w") as out:
        out.writelines(line + "\n" for line in [json.dumps(r) for r in good + good[:1]] + list(bad))
    papers = import_dump(spark, f"{scratch}/dump", f"{scratch}/out")
    rows = {r["id"]: r for r in papers.collect()}
    assert papers.count() == 5 and rows.keys() == {*TRICKY_IDS, "1901.00011"}
    row = rows[TRICKY_IDS[0]]
    assert row["title"] == good[0]["title"] and row["abstract"] is None and str(row["update_date"]) == "2007-04-02"
    assert row["authors_parsed"] == [["Ä", "B", ""], []] and [v["version"] for v in row["versions"]] == ["v1", None]
    assert dict(spark.read.parquet(f"{scratch}/out/rejected").collect()) == bad
    with open(f"{scratch}/out/report.json") as report:
        assert json.load(report) == {"read": 5 + len(bad), "imported": 5, "rejected": len(bad)}


def test_lookup_and_resolve(spark):
    papers = spark.createDataFrame([(i, n) for n, i in enumerate(TRICKY_IDS)], "id string, ref long")
    ids = spark.createDataFrame([("0704.0001",)], "id string")
    assert [r["id"] for r in P.lookup_papers(papers, ids=ids).collect()] == ["0704.0001"]
    assert [r["id"] for r in P.lookup_papers(papers, n=2).collect()] == ["0704.0001", "1901.00010"]
    pairs = spark.createDataFrame([(0, 2, 0.8), (1, 7, 0.3)], "paper1_ref long, paper2_ref long, score double")
    got = sorted(map(tuple, S.resolve_pair_ids(pairs, papers).collect()), key=str)
    assert got == sorted([("1901.00010", "cs/0701005", 0.8), ("0704.0001", None, 0.3)], key=str)
