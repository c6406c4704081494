"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight schedule over the course of training, from 0 to 1. Its
integral is the source's share of all words the mix takes. Laying the documents
of a source end to end, as often as its share asks for, gives each of them a
place in the source's cumulative demand; inverting the demand gives the moment
of training at which the document is due. Sorting by moment gives the training
order. All steps are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerkit.operators.ordering import with_global_position

from .store import if_small, stored

#: Weight at moments of training, straight in between: (moment, weight), from moment 0 to 1.
Schedule = Sequence[tuple[float, float]]

#: Sources take these in turn. Their integrals are 1, 2 and 3: the first fades out, the last grows.
SCHEDULES: Sequence[Schedule] = (((0, 1.5), (1, 0.5)), ((0, 2), (1, 2)), ((0, 2), (0.5, 3), (1, 4)))
#: How often a document may be repeated at most.
REPEATS = 3
#: Stretches into which the documents of each source are dealt, so that many tasks add up one source.
LANES = 4096
#: Rows of the table of lanes up to which it is broadcast; a row has five numbers and the source's name.
BROADCAST_ROWS = 200_000


def _pieces(schedule: Schedule) -> list[tuple[float, float, float, float, float]]:
    """Straight pieces of a schedule: first moment, length, weight at both ends and the integral before it."""
    out, before = [], 0.0
    for (t, a), (end, b) in zip(schedule, schedule[1:], strict=False):
        if end > t:
            out.append((float(t), float(end - t), float(a), float(b), before))
            before += (end - t) * (a + b) / 2
    if not before > 0 or min(w for _, w in schedule) < 0:
        raise ValueError("a schedule needs weights of 0 or more and an integral above 0")
    return out


def integral(schedule: Schedule) -> float:
    t, length, a, b, before = _pieces(schedule)[-1]
    return before + length * (a + b) / 2


def due(schedule: Schedule, share: Column) -> Column:
    """The moment at which a source has had ``share`` (0 to 1) of its demand."""
    out = None
    for t, length, a, b, before in _pieces(schedule):
        need = F.greatest(share * integral(schedule) - before, F.lit(0.0))
        # The root of a x + (b - a) x^2 / (2 length) = need, in a form that also holds for a = b.
        root = 2 * need / F.greatest(a + F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * (b - a) / length * need)), F.lit(1e-300))
        here = t + F.least(root, F.lit(length))
        out = here if out is None else F.when(share * integral(schedule) > before, here).otherwise(out)
    return out


def targets(sizes: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, repeats: int = REPEATS) -> DataFrame:
    """Add ``schedule`` (number of the source's schedule) and ``target`` (words to take) to a table of source and source_size.

    Targets stand in the proportion of the schedules' integrals and add up to
    all words. One that passes ``repeats`` times the source's size stops there;
    the others share the excess by weight, until none passes.
    """
    weights = F.array(*(F.lit(integral(s)) for s in schedules))
    placed = with_global_position(sizes, [F.col("source").asc_nulls_last()], "place")
    numbered = stored(placed.withColumn("schedule", ((F.col("place") - 1) % len(schedules)).cast("int")).drop("place"), "sources")
    weight, most = F.get(weights, F.col("schedule")), F.lit(float(repeats)) * F.col("source_size")
    total = numbered.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        # Sources that pass their limit at this level keep it; the rest share what is left.
        reached = (F.lit(level) * weight >= most) if full >= 0 else F.lit(False)
        row = numbered.agg(
            F.count_if(reached).alias("full"), F.sum(F.when(reached, most)).alias("fixed"), F.sum(F.when(~reached, weight)).alias("open"),
        ).first()
        if row.full == full or not row.open:
            break
        full, level = row.full, (total - (row.fixed or 0.0)) / row.open
    return numbered.withColumn("target", F.least(F.lit(level) * weight, most) if total else F.lit(0.0))


def mix(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, repeats: int = REPEATS) -> DataFrame:
    """The training order: one row per document, sorted by the moment it is first due.

    Returns doc_id, source, size (words), source_size, target (words the mix
    takes from the source), taken (words it takes from the document, repeats
    counted) and moments (when each repeat is due, from 0 to 1). The document at
    which a source reaches its target is taken in part. Documents follow each
    other by a hash of id and text, so the mix is the same in every run.

    A null source is a source of its own. Null, empty and blank texts have size
    0; they and documents beyond the target are not taken, have no moments and
    come last. Repeated rows count as documents of their own. Only doc_id,
    source and text are read.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    order = F.xxhash64("doc_id", "text")
    sized = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), words.alias("size"), order.alias("order")), "sizes")
    # High bits of the order: lanes follow each other as the documents do.
    lane = F.shiftright("order", 64 - LANES.bit_length() + 1)
    sized = sized.withColumns({"lane": lane, "named": F.col("source").isNotNull(), "name": F.coalesce("source", F.lit(""))})
    lanes = stored(sized.groupBy("named", "name", "lane").agg(F.sum("size").alias("lane_size")), "lanes")
    source = F.when(F.col("named"), F.col("name"))
    wanted = targets(lanes.groupBy("named", "name").agg(F.sum("lane_size").alias("source_size")).withColumn("source", source), schedules, repeats)
    earlier = Window.partitionBy("named", "name").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    bases = lanes.withColumn("base", F.coalesce(F.sum("lane_size").over(earlier), F.lit(0))).drop("lane_size")
    bases = stored(bases.join(if_small(wanted.drop("source"), BROADCAST_ROWS), ["named", "name"]), "lane-starts")
    within = Window.partitionBy("named", "name", "lane").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("base") + F.coalesce(F.sum("size").over(within), F.lit(0))
    # A hot source is spread over its lanes, in the join as in the running sum.
    placed = sized.join(if_small(bases, BROADCAST_ROWS), ["named", "name", "lane"]).withColumn("before", before)
    asked = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.expr("CAST(round(target) AS BIGINT) DIV source_size")).otherwise(0)
    placed = placed.withColumns({"asked": asked, "rounds": rounds})
    last = F.least(F.greatest(F.col("asked") - F.col("rounds") * F.col("source_size") - F.col("before"), F.lit(0)), F.col("size"))
    placed = placed.withColumn("last", last).withColumn("taken", F.col("rounds") * F.col("size") + F.col("last"))
    times = (F.col("rounds") + (F.col("last") > 0).cast("long")).cast("int")

    def moment(k: Column) -> Column:
        share = (k * F.col("source_size") + F.col("before")) / F.col("asked")
        choice = F.when(F.col("schedule") == 0, due(schedules[0], share))
        for number, schedule in enumerate(schedules[1:], 1):
            choice = choice.when(F.col("schedule") == number, due(schedule, share))
        return choice

    moments = F.when(F.col("taken") > 0, F.transform(F.sequence(F.lit(0), times - 1), moment)).otherwise(F.array().cast("array<double>"))
    return placed.select("doc_id", "source", "size", "source_size", "target", "taken", moments.alias("moments")).orderBy(
        F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id",
    )
