"""Stored pages, CSV files and streams."""

from __future__ import annotations

import csv
import io
import os
import subprocess
from collections import Counter

from pyspark.sql import functions as F

from offerkit.operators import brands
from offerkit.plans import cleaning as plan
from offerkit.plans.pipelines import run_cleaning_files
from offerkit.sources import csv_files
from offerkit.sources.tables import read_table
from offerkit.streaming import jobs


def fresh_dir() -> str:
    return subprocess.run(["mktemp", "-d", "/tmp/run-XXXXXX"], capture_output=True, text=True, check=True).stdout.strip()


def test_csv_read_matches_stdlib(spark, tables):
    files = read_table(spark, tables, "listing_files")
    got = csv_files.read_listings_csv(files).collect()
    want = 0
    for r in files.collect():
        body = r["body"].lstrip("\ufeff")
        recs = [x for x in csv.reader(io.StringIO(body, newline=""))][1:]
        want += len([x for x in recs if x])
    assert len(got) == want
    assert all(v not in csv_files.NA_TOKENS for row in got for v in row[2:] if v is not None)


def test_csv_round_trip(spark, small):
    raw = read_table(spark, small, "raw_listings")
    clean = plan.clean_listings(raw).drop("listing_id")
    out = fresh_dir()
    path = os.path.join(out, "clean.csv")
    csv_files.write_single_csv(clean, list(clean.columns), path)
    data = open(path, encoding="utf-8").read()
    assert data.startswith("\ufeff" + ",".join(clean.columns) + "\n") and data.endswith("\n")
    back = spark.createDataFrame([(1, "x", data)], "file_id long, file_name string, body string")
    rows = csv_files.read_listings_csv(back)
    typed = rows.select(
        *[F.col(c) for c in ["name", "brand", "model_name", "source"]],
        F.col("price").cast("double"), F.col("rating").cast("double"), F.col("reviews_count").cast("bigint"),
        F.col("screen_size").cast("double"), "processor", "ram", "storage", "gpu", "url", "image")
    cols = typed.columns
    a = Counter(tuple(r) for r in clean.select(*cols).collect())
    b = Counter(tuple(r) for r in typed.collect())
    assert a == b


def test_csv_quoting(spark):
    # made-up values for the test: comma, inch marks, a line break and Arabic text
    df = spark.createDataFrame([('A, "15.6""', 10002000.0, 3, None, " lead", "a\nb", "لابتوب")],
                               "a string, b double, c long, d string, e string, f string, g string")
    line = csv_files.csv_lines(df, ["a", "b", "c", "d", "e", "f", "g"]).first()["csv_line"]
    assert line == '"A, ""15.6""""",10002000.0,3,, lead,"a\nb",لابتوب'


def test_run_cleaning_writes_one_file(spark, small):
    out = fresh_dir()
    clean = run_cleaning_files(read_table(spark, small, "listing_files"), out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert files == ["clean_listings.csv"]
    with open(os.path.join(out, files[0]), encoding="utf-8", newline="") as fh:
        records = [r for r in csv.reader(fh) if r]
    assert records[0][0] == "\ufeffname" and len(records) - 1 == clean.count()


def test_streams_equal_batch(spark, small):
    src = os.path.join(small, "raw_listings.parquet")
    state = fresh_dir()
    streamed = jobs.clean_listings_stream(spark, src, state)
    batch = plan.clean_listings(read_table(spark, small, "raw_listings"))
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.select(*streamed.columns).collect()))
    again = jobs.clean_listings_stream(spark, src, state)  # restart from the checkpoint: nothing new, nothing twice
    assert again.count() == batch.count()


def test_stream_in_parts_equals_batch(spark, small):
    # split the table into several files that arrive as separate micro-batches
    raw = read_table(spark, small, "raw_listings")
    folder = fresh_dir()
    parts = raw.withColumn("_p", F.col("listing_id") % 3)
    for i in range(3):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(folder, "in", f"part{i}"))
    src = os.path.join(folder, "in", "*")
    state = os.path.join(folder, "state")
    s = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(src)
    table = jobs.VersionedTable(spark, f"{state}/table", spark.createDataFrame([], jobs._priced_offers(raw.limit(0)).schema))

    def upsert(batch, epoch):
        from offerkit.operators import dedup
        table.commit(epoch, dedup.dedup_cheapest(table.before(epoch).unionByName(jobs._priced_offers(batch))))

    q = s.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{state}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    from offerkit import queries
    want = Counter(map(tuple, queries.cheapest_offer_per_config(spark, small).collect()))
    assert Counter(map(tuple, table.latest().collect())) == want


def test_brand_and_model(spark):
    aliases = spark.createDataFrame([("lenovo", "Lenovo"), ("thinkpad", "Lenovo"), ("hp", "HP"),
                                     ("hewlett packard", "HP"), ("galaxy book", "Samsung")], "alias string, brand string")
    rows = spark.createDataFrame([
        (1, "Lenovo ThinkPad E14 Gen 5, Intel Core i5", None, None),
        (2, "ThinkPad X1 Carbon - 16GB", None, None),
        (3, "Hewlett  Packard Victus 15 Laptop", None, None),
        (4, "Samsung Galaxy  Book 3 Pro 14 (2023)", "  ", None),
        (5, "MSI Katana 15", "MSI", "Katana"),
        (6, "no brand here", None, None),
        (7, "HPX 15 Laptop", None, None),
    ], "listing_id long, name string, brand string, model_name string")
    b = {r["listing_id"]: (r["brand"], r["derived"]) for r in brands.derive_brand(rows, aliases).collect()}
    assert b == {1: ("Lenovo", True), 2: ("Lenovo", True), 3: ("HP", True), 4: ("Samsung", True),
                 5: ("MSI", False), 6: (None, False), 7: (None, False)}
    m = {r["listing_id"]: r["model_name"] for r in brands.derive_model_name(rows, aliases).collect()}
    assert m[1] == "ThinkPad E14 Gen" and m[2] == "ThinkPad X1 Carbon" and m[3] == "Hewlett Packard Victus"
    assert m[4] == "Galaxy Book 3" and m[5] == "Katana" and m[6] is None
