"""CSV exports read, written and streamed; the file contents are made up for the tests."""

from __future__ import annotations

import csv
import random
import subprocess

import pytest

from offerkit import queries
from offerkit.operators import crawl
from offerkit.sources import csv_files
from offerkit.sources.tables import read_table
from offerkit.streaming import jobs

FILE = "file_id long, file_name string, written_at timestamp, body string"


def read(spark, *bodies: str | None):
    return csv_files.read_records(spark.createDataFrame(list(enumerate(bodies)), "file_id long, body string"), ("file_id",))


def test_line_ends_quotes_and_long_fields(spark):
    long = 'x""y,\r\n' * 200_000
    body = f'﻿name,price,source\r\na\rb,1,"N, ""q""\r\n"\n\n"{long}",2,\r\n5" panel,3\nextra,4,Noon,more\nlast,"NULL","open\n1,2'
    got = read(spark, body, None, "", "name\n").orderBy("line_no").collect()
    assert [(r.name, r.price, r.source, r.malformed) for r in got] == [
        ("a\rb", "1", 'N, "q"\r\n', False), (long.replace('""', '"'), "2", None, False), ('5" panel', "3", None, False),
        ("extra", "4", "Noon", True), ("last", None, "open\n1,2", False),
    ]
    assert [r.line_no for r in got] == [1, 2, 3, 4, 5]


def test_merged_file_holds_the_merged_listings_in_order(spark, tables, tmp_path):
    path = str(tmp_path / "out" / "all.csv")
    report = queries.merge_report(spark, tables, path).collect()
    merged = queries.union_sources(spark, tables).orderBy("merge_pos").collect()
    with open(path, encoding="utf-8", newline="") as file:
        text = file.read()
    assert text.startswith("﻿" + ",".join(crawl.RAW_COLUMNS) + "\n") and text.endswith("\n")
    back = read(spark, text).orderBy("line_no").collect()
    assert [tuple(r[c] for c in crawl.RAW_COLUMNS) for r in back] == [
        tuple(None if r[c] in csv_files.NA_TOKENS else r[c] for c in crawl.RAW_COLUMNS) for r in merged
    ]
    shops = {r.source: sum(m.source == r.source for m in merged) for r in read_table(spark, tables, "shop_sites").collect()}
    assert {r.source: r.products for r in report} == shops and {r.total_products for r in report} == {len(merged)}
    with pytest.raises(FileExistsError):
        queries.merge_report(spark, tables, path)


def test_written_clean_table_equals_its_reported_lines(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "scratch_path", lambda spark, purpose: str(tmp_path / purpose))
    lines = [r.csv_line for r in queries.write_listings_csv(spark, small).collect()]
    with open(tmp_path / "clean-csv" / "clean_listings.csv", encoding="utf-8", newline="") as file:
        header, rest = file.read().split("\n", 1)
    assert header.startswith("﻿name,brand") and len(rest) == sum(len(x) + 1 for x in lines)
    assert sorted(csv.reader(rest.splitlines(True))) == sorted(next(csv.reader(x.splitlines(True))) for x in lines)


@pytest.mark.parametrize("seed", [1, 2])
def test_exports_arriving_in_any_order_give_one_table(spark, seed):
    rng = random.Random(seed)
    folder = subprocess.run(["mktemp", "-d", "/tmp/run-XXXXXX"], capture_output=True, text=True, check=True).stdout.strip()
    bodies = ["name,price\na,1\na,1\nb,2,x\n", "name,price\na,1\n", "﻿price,name\r\n3,c\r\n4\r\n", "name\n"]
    files = [(i, f"f{i}.csv", None, bodies[i % 4]) for i in range(10, 19)] + [(30, "none.csv", None, None)]
    rng.shuffle(files)
    want = [(12, 1, "a", "1"), (12, 2, "a", "1"), (13, 1, "a", "1"), (10, 1, "c", "3"), (10, 2, None, "4")]
    inbox, state = f"{folder}/inbox", f"{folder}/state"
    for k in range(0, 10, 4):
        for one in files[k : k + 4]:
            spark.createDataFrame([one], FILE).coalesce(1).write.mode("append").parquet(inbox)
        # Each run is a restart; files come in epochs of one.
        table = jobs.listing_files_stream(spark, inbox, state, files_per_epoch=1)
    assert sorted((r.file_id, r.line_no, r.name, r.price) for r in table.collect()) == sorted(want)
    assert [(r.file_id, r.line_no, r.name) for r in jobs.quarantined_records(spark, state).collect()] == [(12, 3, "b")]
    assert jobs.listing_files_stream(spark, inbox, state).count() == len(want)


def test_registered_stream_equals_the_distinct_exports(spark, tables):
    files = read_table(spark, tables, "listing_files")
    first: dict = {}
    for r in files.collect():
        if r.body is not None:
            first[r.body] = min(r.file_id, first.get(r.body, r.file_id))
    got = queries.stream_listing_files(spark, tables)
    whole = csv_files.read_records(files, ("file_id",)).where("NOT malformed").drop("malformed").collect()
    assert sorted(map(tuple, got.collect()), key=str) == sorted({tuple(r) for r in whole if r.file_id in first.values()}, key=str)


def test_returned_lines_are_read_from_storage_not_cleaned_again(spark, small):
    plan = queries.write_listings_csv(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "parquet" in plan and "Aggregate" not in plan
