"""Crawl bookkeeping over captured product cards.

A crawl is a chain of runs: a run stopped part-way and the runs restarted
from it read as one crawl, named by its root run. Over a crawl's cards:

* first-seen deduplication keeps the first card per key in
  (page_no, card_pos) order - a window ranked per (crawl, key) whose
  ``rank = 1`` filter Spark splits into a partial top-1 before the shuffle,
  so a key repeated on many pages (a stalled site) does not pile up in one
  task;
* the stop page is the first walked page that is missing, empty or adds no
  new key; pages after it are dropped. Page statistics are one aggregate per
  (crawl, page), far smaller than the cards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerkit.session import checkpoint_root
from offerkit.functions.specs import title_gpu, title_processor, title_ram, title_screen, title_storage

NO_LIMIT_PAGES = 9999
RAW_COLUMNS = [
    "name", "price", "rating", "reviews_count", "screen_size", "processor", "ram", "storage", "gpu",
    "url", "image", "source",
]
KNOWN_SHOPS = ("Noon", "Amazon", "Jumia")
# Shops whose cards without a key are kept (they are never counted as new).
KEEP_KEYLESS = ("Noon", "Jumia")


# ------------------------------------------------------------- crawl chains

def _jump(nodes: DataFrame, edges: DataFrame, rounds: int) -> tuple[DataFrame, bool]:
    """Pointer doubling over (id, anc, dist, low).

    After k rounds ``anc`` is 2**k steps ahead (a root points to itself at
    distance 0) and ``low`` is the smallest id met on the way. Rounds stop as
    soon as every walk has reached a root; each round is checkpointed, so
    lineage stays one join deep. Returns the table and whether every walk
    ended at a root.
    """
    parents = edges.select(F.col("id").alias("e_id"), F.col("p").alias("e_p"))
    cur = nodes.checkpoint(eager=True)
    for _ in range(rounds):
        nxt = cur.select(
            F.col("id").alias("n_id"), F.col("anc").alias("n_anc"), F.col("dist").alias("n_dist"), F.col("low").alias("n_low")
        )
        cur = cur.join(nxt, cur["anc"] == nxt["n_id"], "left").select(
            "id",
            F.coalesce("n_anc", "anc").alias("anc"),
            (F.col("dist") + F.coalesce("n_dist", F.lit(0))).alias("dist"),
            F.least("low", F.coalesce("n_low", "low")).alias("low"),
        ).checkpoint(eager=True)
        open_walks = cur.join(parents, cur["anc"] == parents["e_id"]).where(F.col("e_p").isNotNull())
        if open_walks.isEmpty():
            return cur, True
    return cur, False


def crawl_chains(runs: DataFrame, id_col: str = "crawl_id", parent: str = "resume_of") -> DataFrame:
    """Root run and steps to it for every run.

    The walk follows ``resume_of`` until a run without one (or naming a run
    that is not in the table). When the walk revisits a run, the root is the
    smallest id on that cycle. Chains of any length take O(log n) rounds of
    joins, stopping early once all walks end; lineage is cut by checkpoints
    in the shared checkpoint folder.
    """
    checkpoint_root(runs.sparkSession)
    base = runs.select(F.col(id_col).alias("id"), F.col(parent).alias("p")).dropDuplicates(["id"])
    ids = base.select(F.col("id").alias("pid"))
    edges = base.join(ids, base["p"] == ids["pid"], "left").select("id", F.col("pid").alias("p")).checkpoint(eager=True)
    n = max(edges.count(), 1)
    rounds = max(1, math.ceil(math.log2(n)) + 1)

    def start(e: DataFrame) -> DataFrame:
        return e.select(
            "id",
            F.coalesce("p", "id").alias("anc"),
            F.when(F.col("p").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
            F.col("id").alias("low"),
        )

    walked, ended = _jump(start(edges), edges, rounds)
    if not ended:
        # Walks that never reach a root end on a cycle: after enough rounds
        # ``anc`` lies on it and ``low`` of that node is the cycle's smallest
        # id. Cutting the edge out of that run turns it into the root.
        on_cycle = walked.select(F.col("id").alias("c_id"), F.col("low").alias("cycle_low"))
        ends = walked.join(edges.select(F.col("id").alias("e_id"), F.col("p").alias("e_p")), F.col("anc") == F.col("e_id"))
        cyc = ends.where(F.col("e_p").isNotNull()).join(on_cycle, F.col("anc") == F.col("c_id")).select("cycle_low").distinct()
        cut = edges.join(cyc, edges["id"] == cyc["cycle_low"], "left").select(
            "id", F.when(F.col("cycle_low").isNotNull(), F.lit(None)).otherwise(F.col("p")).alias("p"))
        walked, _ = _jump(start(cut), cut, rounds)
    return walked.select(
        F.col("id").alias(id_col), F.col("anc").alias("root_crawl_id"), F.col("dist").cast("int").alias("chain_pos"))


def with_root(df: DataFrame, chains: DataFrame, id_col: str = "crawl_id") -> DataFrame:
    """Replace a run id by its crawl's root run id."""
    c = chains.select(F.col("crawl_id").alias("_run"), "root_crawl_id")
    return df.join(c, df[id_col] == c["_run"], "left").withColumn(
        id_col, F.coalesce("root_crawl_id", F.col(id_col))).drop("_run", "root_crawl_id")


# ---------------------------------------------------------------- page plan

def page_limit(max_pages: Column) -> Column:
    return F.when(max_pages.isNull() | (max_pages == 0), F.lit(NO_LIMIT_PAGES)).otherwise(max_pages)


def page_plan(runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Expected result-page URLs of each run, first_page .. limit."""
    s = sites.select(F.col("source").alias("_src"), "page_suffix")
    r = runs.join(s, runs["source"] == s["_src"])
    n = page_limit(F.col("max_pages"))
    pages = r.where(F.col("first_page") <= n).select(
        "crawl_id", "base_url", "page_suffix", F.explode(F.sequence(F.col("first_page"), n)).alias("page_no"))
    url = F.when(F.col("page_no") == 1, F.col("base_url")).otherwise(
        F.concat(F.col("base_url"), F.replace(F.col("page_suffix"), F.lit("{n}"), F.col("page_no").cast("string"))))
    return pages.select("crawl_id", F.col("page_no").cast("int"), url.alias("url"))


def chain_walk_bounds(runs: DataFrame, chains: DataFrame) -> DataFrame:
    """Per crawl: the first page walked and the first page beyond the plan.

    Each page number belongs to the run of the crawl with the greatest
    first_page not above it (of several, the latest in the chain); the page is
    planned when it is within that run's limit. The first unplanned page ends
    the walk with reason 'limit'. Pages before the root's first are not walked.
    """
    roots = runs.select(F.col("crawl_id").alias("root_crawl_id"), F.col("first_page").alias("walk_from"))
    r = runs.join(chains.select("crawl_id", "root_crawl_id", "chain_pos"), "crawl_id").join(roots, "root_crawl_id")
    r = r.select("root_crawl_id", "crawl_id", "chain_pos", "first_page", "walk_from", page_limit(F.col("max_pages")).alias("n"))
    w = Window.partitionBy("root_crawl_id").orderBy("first_page", "chain_pos", "crawl_id")
    r = r.withColumn("next_first", F.lead("first_page").over(w))
    end = F.greatest(F.col("n") + 1, F.col("first_page"), F.col("walk_from"))
    beyond = F.when(F.col("next_first").isNull() | (end < F.col("next_first")), end)
    return r.groupBy("root_crawl_id").agg(F.min(beyond).alias("walk_end"), F.first("walk_from").alias("walk_from"))


# ---------------------------------------------------------- card operators

def keyed(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def drop_keyless_cards(cards: DataFrame, source: str = "source", key: str = "card_key") -> DataFrame:
    """Drop Amazon cards whose key is NULL or empty; other shops pass."""
    return cards.where(~((F.col(source) == "Amazon") & ~keyed(F.col(key))))


def compose_price(whole: Column, fraction: Column) -> Column:
    """Whole part (one trailing '.' removed) + '.' + fraction; NULL if either is missing."""
    return F.concat(F.regexp_replace(whole, r"\.$", ""), F.lit("."), fraction)


def rating_token(c: Column) -> Column:
    """Text before the first space."""
    return F.substring_index(c, " ", 1)


def first_seen(cards: DataFrame, crawl: str = "crawl_id", key: str = "card_key", source: str = "source",
               order: tuple[str, ...] = ("page_no", "card_pos", "card_id"), uid: str = "card_id") -> DataFrame:
    """Keep the first card of each key per crawl; keyless Noon/Jumia cards all stay.

    Keyless cards rank alone (their own id joins the partition key), so one
    window serves both kinds of card.
    """
    k = F.col(key)
    part = [F.col(crawl), F.when(keyed(k), k), F.when(~keyed(k), F.col(uid))]
    rn = F.row_number().over(Window.partitionBy(*part).orderBy(*order))
    kept = cards.where(keyed(k) | F.col(source).isin(*KEEP_KEYLESS))
    return kept.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")


def page_stats(cards: DataFrame, crawl: str = "crawl_id", key: str = "card_key") -> DataFrame:
    """Cards and new keys per (crawl, page); a key is new on the lowest page it appears on."""
    k = F.col(key)
    pages = cards.groupBy(crawl, "page_no").agg(F.count(F.lit(1)).alias("cards"))
    firsts = cards.where(keyed(k)).groupBy(crawl, key).agg(F.min("page_no").alias("page_no"))
    new = firsts.groupBy(crawl, "page_no").agg(F.count(F.lit(1)).alias("new_keys"))
    return pages.join(new, [crawl, "page_no"], "left").select(
        crawl, F.col("page_no").cast("int"), "cards", F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"))


def stop_pages(stats: DataFrame, bounds: DataFrame, crawl: str = "crawl_id") -> DataFrame:
    """First walked page that is missing, empty or adds no new key.

    ``stats`` holds one row per present page with ``cards`` and ``new_keys``
    (``cards`` 0 for a stored page without cards, ``missing`` true for a
    stored page that failed to load). Returns crawl, stop_page and reason;
    stop_page is NULL with reason 'limit' when the plan ends first.
    """
    b = bounds.withColumnRenamed("root_crawl_id", crawl)
    s = stats.join(b, crawl).where((F.col("page_no") >= F.col("walk_from")) & (F.col("page_no") < F.col("walk_end")))
    if "missing" not in s.columns:
        s = s.withColumn("missing", F.lit(False))
    w = Window.partitionBy(crawl).orderBy("page_no")
    expect = F.coalesce(F.lag("page_no").over(w) + 1, F.col("walk_from"))
    s = s.withColumn("gap_at", F.when(F.col("page_no") > expect, expect))
    bad = F.when(F.col("missing"), F.lit(1)).when(F.col("cards") == 0, F.lit(2)).when(F.col("new_keys") == 0, F.lit(3))
    s = s.withColumn("bad", bad)
    cand = s.groupBy(crawl).agg(
        F.min("gap_at").alias("gap"),
        F.min(F.when(F.col("bad").isNotNull(), F.struct("page_no", "bad"))).alias("first_bad"),
        F.max("page_no").alias("last"),
    )
    walk = b.join(cand, crawl, "left")
    after_last = F.when(F.coalesce(F.col("last") + 1, F.col("walk_from")) < F.col("walk_end"),
                        F.coalesce(F.col("last") + 1, F.col("walk_from")))
    missing_at = F.least(F.col("gap"), after_last)
    bad_at = F.col("first_bad.page_no")
    reason_bad = F.element_at(F.array(F.lit("missing"), F.lit("empty"), F.lit("no_new_keys")), F.col("first_bad.bad"))
    stop = F.least(missing_at, bad_at)
    reason = (
        F.when(stop.isNull(), F.lit("limit"))
        .when(missing_at.isNotNull() & ((bad_at.isNull()) | (missing_at < bad_at)), F.lit("missing"))
        .otherwise(reason_bad)
    )
    return walk.select(crawl, stop.cast("int").alias("stop_page"), reason.alias("reason"), "walk_from", "walk_end")


def truncate_stalled(cards: DataFrame, runs: DataFrame, chains: DataFrame, crawl: str = "crawl_id") -> DataFrame:
    """Cards kept by first-seen dedup on the pages up to each crawl's stop page.

    ``cards`` carry root crawl ids. The stop page keeps only its keyless
    Noon and Jumia cards (its keyed cards are all repeats).
    """
    bounds = chain_walk_bounds(runs, chains)
    stops = stop_pages(page_stats(cards, crawl), bounds, crawl)
    kept = first_seen(cards, crawl)
    last = F.coalesce(F.col("stop_page"), F.col("walk_end") - 1)
    return kept.join(stops.select(crawl, "stop_page", "walk_from", "walk_end"), crawl).where(
        (F.col("page_no") >= F.col("walk_from")) & (F.col("page_no") <= last)
    ).drop("stop_page", "walk_from", "walk_end")


def tag_source(cards: DataFrame, name: str = "name") -> DataFrame:
    """The twelve raw listing columns: captured fields plus title specs.

    Amazon's price is composed from its whole and fraction parts, and the
    rating label is cut to its leading token.
    """
    n = F.col(name)
    price = F.when(F.col("source") == "Amazon", compose_price(F.col("price"), F.col("price_fraction"))).otherwise(
        F.col("price"))
    return cards.where(F.col("source").isin(*KNOWN_SHOPS)).withColumns({
        "price": price,
        "rating": rating_token(F.col("rating")),
        "screen_size": title_screen(n),
        "processor": title_processor(n),
        "ram": title_ram(n),
        "storage": title_storage(n),
        "gpu": title_gpu(n),
    })
