"""Structured Streaming jobs that keep listing tables current.

Sources are Parquet folders read as file streams (new files are new rows).
Each job keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off.

* Daily counts per shop use Spark's own streaming aggregation state; no
  watermark is set, so a late row always updates its own day.
* The cheapest-offer and clean tables are upserted in ``foreachBatch``:
  unknown-key rows are appended per epoch, and known-key winners are kept per
  hash bucket of the key, so an epoch rewrites only the buckets its rows
  touch. An epoch builds only on versions older than itself and writes new
  attempt folders, so a replayed epoch neither loses nor doubles rows.
* CSV exports are stored by content, so a file delivered again adds nothing;
  which of its ids counts is decided when the table is read.
* Card ingest stores each epoch's cards by a hash bucket of the crawl and
  recomputes listings only for the crawls that epoch touched, reading only
  their buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.functions.numbers import utc_date
from offerkit.operators import cleaning, crawl, dedup
from offerkit.plans import cleaning as plan
from offerkit.plans import ingest
from offerkit.functions.families import processor_family
from offerkit.sources import csv_files

OFFER_COLUMNS = ["listing_id", "source", "brand", "processor", "ram", "storage", "price"]


def _schema_of(spark: SparkSession, path: str):
    return spark.read.parquet(path).schema


def _file_stream(spark: SparkSession, path: str, schema, files_per_epoch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path``: a folder of files, or one table file.

    For a single file the stream watches its folder, filtered to that name.
    """
    fs, p = _fs(spark, path)
    stream = spark.readStream.schema(schema)
    if files_per_epoch:
        stream = stream.option("maxFilesPerTrigger", files_per_epoch)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return stream.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return stream.parquet(path)


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _complete_attempts(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """Per number, the path of a complete attempt folder under ``root``.

    Layout: ``<root>/<prefix><n>/attempt=<id>``; an attempt is complete when
    its ``_SUCCESS`` marker exists. Attempts of one number hold equal rows
    (each is computed from the same inputs), so any complete one will do.
    """
    fs, p = _fs(spark, root)
    found: dict[int, str] = {}
    if not fs.exists(p):
        return found
    jpath = spark._jvm.org.apache.hadoop.fs.Path
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith(prefix):
            continue
        n = int(name[len(prefix):])
        for att in fs.listStatus(st.getPath()):
            if fs.exists(jpath(att.getPath(), "_SUCCESS")):
                found[n] = f"{root}/{name}/{att.getPath().getName()}"
                break
    return found


def _latest_version(spark: SparkSession, root: str) -> str | None:
    done = _complete_attempts(spark, root, "v=")
    return done[max(done)] if done else None


class VersionedTable:
    """A table whose every committed epoch is one immutable Parquet version.

    A replayed epoch writes a new attempt folder next to any earlier one
    instead of replacing it, so nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str, empty: DataFrame):
        self.spark, self.root, self.empty = spark, root.rstrip("/"), empty

    def before(self, epoch: int) -> DataFrame:
        """The newest version older than ``epoch`` (the state an epoch builds on)."""
        done = {n: p for n, p in _complete_attempts(self.spark, self.root, "v=").items() if n < epoch}
        return self.spark.read.parquet(done[max(done)]) if done else self.empty

    def commit(self, epoch: int, df: DataFrame) -> None:
        df.write.parquet(f"{self.root}/v={epoch}/attempt={uuid.uuid4().hex}")

    def latest(self) -> DataFrame:
        path = _latest_version(self.spark, self.root)
        return self.spark.read.parquet(path) if path else self.empty


OFFER_BUCKETS = 64


class OfferState:
    """Stored cheapest-offer state of a stream, rewritten only where a batch lands.

    Rows with an unknown key part are append-only: each epoch adds its own
    folder. Known-key winners are stored per hash bucket of the key; an
    epoch reads the latest version of the buckets its rows touch, keeps the
    cheapest row per key and writes those buckets as its version. Attempt
    folders are never replaced, so a replayed epoch just adds an equal attempt.
    """

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _bucket(self) -> Column:
        keys = [F.col(f"key_{k}") for k in dedup.DEDUP_KEYS]
        return F.pmod(F.xxhash64(*keys), F.lit(OFFER_BUCKETS)).cast("int")

    def _known_versions(self, before: int | None = None) -> dict[int, str]:
        """Latest complete path per bucket, from epochs before ``before``."""
        latest: dict[int, tuple[int, str]] = {}
        for epoch, attempt in _complete_attempts(self.spark, f"{self.root}/known", "v=").items():
            if before is not None and epoch >= before:
                continue
            fs, p = _fs(self.spark, attempt)
            for st in fs.listStatus(p):
                name = st.getPath().getName()
                if name.startswith("bucket="):
                    b = int(name[len("bucket="):])
                    if b not in latest or latest[b][0] < epoch:
                        latest[b] = (epoch, f"{attempt}/{name}")
        return {b: path for b, (_, path) in latest.items()}

    def _read(self, paths: list[str]) -> DataFrame:
        parts = [self.spark.read.schema(self.schema).parquet(p) for p in paths]
        out = self.spark.createDataFrame([], self.schema)
        for part in parts:
            out = out.unionByName(part)
        return out

    def merge(self, epoch: int, rows: DataFrame) -> None:
        cols = [f.name for f in self.schema.fields]
        keyed = dedup.normalise_key(rows.select(*cols)).persist()
        try:
            keyed.where(~F.col("all_known")).select(*cols).write.parquet(
                f"{self.root}/unknown/epoch={epoch}/attempt={uuid.uuid4().hex}")
            known = keyed.where(F.col("all_known")).withColumn("bucket", self._bucket())
            touched = [r["bucket"] for r in known.select("bucket").distinct().collect()]  # at most OFFER_BUCKETS
            prev = self._known_versions(before=epoch)
            old = self._read([prev[b] for b in touched if b in prev])
            old = dedup.normalise_key(old).withColumn("bucket", self._bucket()).select(*cols, "bucket")
            merged = dedup.dedup_cheapest(old.unionByName(known.select(*cols, "bucket")))
            merged.write.partitionBy("bucket").parquet(f"{self.root}/known/v={epoch}/attempt={uuid.uuid4().hex}")
        finally:
            keyed.unpersist()

    def table(self) -> DataFrame:
        known = list(self._known_versions().values())
        unknown = list(_complete_attempts(self.spark, f"{self.root}/unknown", "epoch=").values())
        return self._read(known + unknown)


def _run_stream(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _priced_offers(rows: DataFrame) -> DataFrame:
    """Rows as the cheapest-offer query sees them: named, priced, processor family."""
    r = cleaning.clean_price(cleaning.drop_critical_nulls(rows.select(*OFFER_COLUMNS, "name")))
    return r.withColumn("processor", processor_family(F.col("processor"))).select(*OFFER_COLUMNS)


def cheapest_offers_stream(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Running cheapest offer per configuration over a listing stream."""
    schema = _schema_of(spark, source)
    out_schema = _priced_offers(spark.read.schema(schema).parquet(source).limit(0)).schema
    state = OfferState(spark, f"{state_dir}/table", out_schema)

    def upsert(batch: DataFrame, epoch: int) -> None:
        state.merge(epoch, _priced_offers(batch))

    stream = _file_stream(spark, source, schema)
    _run_stream(stream, upsert, f"{state_dir}/checkpoint")
    return state.table()


def clean_listings_stream(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Clean listings kept current: per known key the cheapest row so far, unknown-key rows appended."""
    schema = _schema_of(spark, source)
    sample = spark.read.schema(schema).parquet(source).limit(0)
    staged_cols = ["listing_id", *plan.STAGE_OUTPUT]
    state = OfferState(spark, f"{state_dir}/table", plan.dedup_input(sample).select(*staged_cols).schema)

    def upsert(batch: DataFrame, epoch: int) -> None:
        state.merge(epoch, plan.dedup_input(batch).select(*staged_cols))

    stream = _file_stream(spark, source, schema)
    _run_stream(stream, upsert, f"{state_dir}/checkpoint")
    return cleaning.finalise_schema(state.table(), keep=("listing_id",))


def daily_source_counts_stream(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Listings per UTC day and shop, maintained by a stateful streaming aggregate."""
    schema = _schema_of(spark, source)
    stream = _file_stream(spark, source, schema)
    counts = stream.groupBy(utc_date("scraped_at").alias("day"), "source").agg(F.count(F.lit(1)).alias("listings"))
    out = f"{state_dir}/counts"

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.parquet(f"{out}/v={epoch}/attempt={uuid.uuid4().hex}")

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    path = _latest_version(spark, out)
    empty = spark.createDataFrame([], "day date, source string, listings bigint")
    return spark.read.parquet(path) if path else empty


CARD_BUCKETS = 64


def ingest_cards_stream(spark: SparkSession, source: str, runs: DataFrame, state_dir: str) -> DataFrame:
    """Raw listings from a stream of captured cards, per crawl as cards arrive.

    Each epoch stores its cards, partitioned by a hash bucket of the crawl's
    root run, and recomputes listings only for the crawls it touched,
    reading only those crawls' buckets; other crawls keep their rows. The
    result equals the batch job over all cards received.
    """
    schema = _schema_of(spark, source)
    chains = crawl.crawl_chains(runs)
    sample = spark.read.schema(schema).parquet(source).limit(0)
    out_cols = ["card_id", "crawl_id", *crawl.RAW_COLUMNS]
    empty_out = spark.createDataFrame([], ingest.listings_from_cards(sample, runs, chains).select(*out_cols).schema)
    listings = VersionedTable(spark, f"{state_dir}/listings", empty_out)
    cards_root = f"{state_dir}/cards"
    bucket = F.pmod(F.xxhash64("_root"), F.lit(CARD_BUCKETS)).cast("int")

    def apply(batch: DataFrame, epoch: int) -> None:
        roots = chains.select(F.col("crawl_id").alias("_cid"), F.col("root_crawl_id").alias("_root"))
        tagged = batch.join(roots, batch["crawl_id"] == roots["_cid"], "left").withColumn(
            "_root", F.coalesce("_root", "crawl_id"))
        tagged = tagged.withColumn("bucket", bucket).drop("_cid", "_root")
        tagged.write.partitionBy("bucket").parquet(f"{cards_root}/epoch={epoch}/attempt={uuid.uuid4().hex}")
        touched = crawl.with_root(batch.select("crawl_id"), chains).distinct()
        # bounded by the bucket count
        hit = [r["b"] for r in touched.select(F.pmod(F.xxhash64("crawl_id"), F.lit(CARD_BUCKETS)).cast("int").alias("b"))
               .distinct().collect()]
        stored = _complete_attempts(spark, cards_root, "epoch=")
        paths = [p for n, p in sorted(stored.items()) if n <= epoch]
        if hit:
            cards = _read_buckets(spark, paths, schema, hit)
            rooted_all = crawl.with_root(cards, chains).join(touched, "crawl_id", "left_semi")
            fresh = ingest.listings_from_cards(rooted_all, runs, chains).select(*out_cols)
        else:
            fresh = empty_out
        kept = listings.before(epoch).join(touched, "crawl_id", "left_anti")
        listings.commit(epoch, kept.unionByName(fresh))

    stream = _file_stream(spark, source, schema)
    _run_stream(stream, apply, f"{state_dir}/checkpoint")
    return listings.latest().drop("crawl_id")


def _read_buckets(spark: SparkSession, attempts: list[str], schema, buckets: list[int]) -> DataFrame:
    """Stored cards of the given buckets only (partition folders of each epoch attempt)."""
    fs_paths = []
    for a in attempts:
        fs, _ = _fs(spark, a)
        for b in buckets:
            p = f"{a}/bucket={b}"
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p)):
                fs_paths.append(p)
    if not fs_paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*fs_paths)


DELIVERY = "content string, file_id bigint"
_RECORD_COLUMNS = "content string, line_no bigint, " + ", ".join(f"{c} string" for c in csv_files.LISTING_COLUMNS) + ", malformed boolean"


def _epochs(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all complete epochs, or of those before one."""
    paths = [path for n, path in _complete_attempts(spark, root, "epoch=").items() if before is None or n < before]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def listing_files_stream(spark: SparkSession, source: str, state_dir: str, files_per_epoch: int | None = None) -> DataFrame:
    """The raw listing table of all CSV exports received so far.

    Files with equal bodies are one export, known by its lowest file_id,
    whatever order they arrive in. Each epoch appends its deliveries (content
    and file_id) and the records of contents not seen before. Both are found by
    content, so no stored row ever changes. ``quarantined_records`` has the
    malformed records.
    """
    schema = _schema_of(spark, source)
    deliveries, records = f"{state_dir}/deliveries", f"{state_dir}/records"

    def load(batch: DataFrame, epoch: int) -> None:
        files = batch.where("body IS NOT NULL").select(F.sha2(F.col("body").cast("binary"), 256).alias("content"), "file_id", "body")
        files.select("content", "file_id").write.parquet(f"{deliveries}/epoch={epoch}/attempt={uuid.uuid4().hex}")
        seen = _epochs(spark, deliveries, DELIVERY, before=epoch).select("content").distinct()
        new = files.select("content", "file_id").join(seen, "content", "left_anti").groupBy("content").agg(F.min("file_id").alias("file_id"))
        fresh = csv_files.read_records(files.join(new, ["content", "file_id"]), ("content",))
        fresh.write.parquet(f"{records}/epoch={epoch}/attempt={uuid.uuid4().hex}")

    _run_stream(_file_stream(spark, source, schema, files_per_epoch), load, f"{state_dir}/checkpoint")
    return _received_records(spark, state_dir).where("NOT malformed").drop("malformed")


def _received_records(spark: SparkSession, state_dir: str) -> DataFrame:
    owners = _epochs(spark, f"{state_dir}/deliveries", DELIVERY).groupBy("content").agg(F.min("file_id").alias("file_id"))
    records = _epochs(spark, f"{state_dir}/records", _RECORD_COLUMNS)
    return records.join(owners, "content").select("file_id", "line_no", *csv_files.LISTING_COLUMNS, "malformed")


def quarantined_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """file_id and line_no of the received records that have more fields than their file's header, with the fields that fit."""
    return _received_records(spark, state_dir).where("malformed").drop("malformed")
