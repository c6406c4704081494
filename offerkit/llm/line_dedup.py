"""Removal of lines that repeat an earlier line of the corpus, exactly or but for one word.

Repeats with the same words are found by hash. For near repeats each line emits
its deletion neighbourhood: a key for every way to leave out one word and for
every place where one could be missing. Two lines share a key exactly if one
word replaced, added or left out turns one into the other. Such a pair also
agrees on one half, so only lines that share a half with another line take part.

A short line recurs by chance, so it is compared together with the lines next to
it: as many as it takes to reach the length of a line that counts on its own.
All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import if_small, stored

#: Shorter lines recur by chance and only count together with their neighbours.
MIN_WORDS = 6
#: Shorter lines are only matched exactly.
NEAR_WORDS = 10
#: Words over which hashes are summed up at a time.
BLOCK = 64
#: Rows of a stored table up to which it is broadcast.
BROADCAST_ROWS = 300_000
#: Scripts without spaces between words, and how many of their characters count as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
CHARACTERS = 2


def _clean(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r"))


def _n_words(value: Column) -> Column:
    """What stands between single spaces."""
    return F.octet_length(value) - F.octet_length(F.replace(value, F.lit(" "), F.lit(""))) + 1


def _has_words(value: Column, n: int) -> Column:
    """Whether there are at least ``n`` words; reads no further than those."""
    return F.octet_length(F.substring_index(value, " ", n - 1)) < F.octet_length(value)


def _may_be_unspaced(value: Column) -> Column:
    """Whether a line has few spaces and could hold enough characters of UNSPACED, of three bytes or more, to be longer than its spaces say."""
    return (F.octet_length(value) - F.char_length(value) >= 4 * CHARACTERS) & ~_has_words(value, NEAR_WORDS)


def _as_words(value: Column) -> Column:
    """How many words the characters of UNSPACED in a line count as."""
    return F.floor(F.char_length(F.regexp_replace(value, f"[^{UNSPACED}]+", "")) / CHARACTERS).cast("int")


def _has_size(value: Column, n: int) -> Column:
    """Whether a line is as long as ``n`` words; in scripts without spaces this follows from the characters."""
    return _has_words(value, n) | (_may_be_unspaced(value) & (_as_words(value) >= n))


def _spaced(value: Column) -> Column:
    """The line with a space after each character of UNSPACED if it has few spaces of its own, so that these characters are its words."""
    return F.when(_may_be_unspaced(value), F.regexp_replace(value, f"([{UNSPACED}])(?=[^ ])", "$1 ")).otherwise(value)


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with enough words: their document and number, text, and two hashes of the text."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "value")).withColumn("value", _clean(F.col("value")))
    # A line of MIN_WORDS words has at least the spaces between them.
    return lines.where(F.octet_length("value") >= MIN_WORDS).where(_has_size(F.col("value"), MIN_WORDS)).select(
        "doc_id", "line", "value", F.xxhash64("value").alias("a"), F.xxhash64(F.lit(1), "value").alias("b"),
    )


def _short_lines(docs: DataFrame) -> DataFrame:
    """Lines with fewer words, each with two hashes of the stretch of MIN_WORDS words or more that begins with it, and of the one that ends with it.

    Stretches consist of whole lines. Lines without a word are passed over. At
    the ends of a text there may be only one stretch, or none.
    """
    cleaned = F.filter(F.transform(F.split("text", "\n"), lambda x, at: F.struct(at.alias("line"), _clean(x).alias("value"))), lambda x: x["value"] != "")

    def size(value: Column) -> Column:
        fewer = F.when(_may_be_unspaced(value), F.greatest(_n_words(value), _as_words(value))).otherwise(_n_words(value))
        return F.when(_has_words(value, MIN_WORDS), MIN_WORDS).otherwise(fewer)

    sized = F.transform("cleaned", lambda x: F.struct(x["line"].alias("line"), x["value"].alias("value"), size(x["value"]).alias("size")))

    def stretch(at: Column, step: int) -> Column:
        """Length and hashes of the lines from one place on, in one direction."""

        def longer(done: Column, k: Column) -> Column:
            line = F.get("sized", at + k * step)
            more = F.struct(
                (done["size"] + line["size"]).alias("size"), F.xxhash64(done["a"], line["value"]).alias("a"), F.xxhash64(line["value"], done["b"]).alias("b"),
            )
            return F.when((done["size"] >= MIN_WORDS) | line.isNull(), done).otherwise(more)

        start = F.struct(F.lit(0).alias("size"), F.lit(step).cast("long").alias("a"), F.lit(step).cast("long").alias("b"))
        return F.aggregate(F.array(*map(F.lit, range(MIN_WORDS))), start, longer)

    def both(x: Column, at: Column) -> Column:
        found = F.array(*(F.struct(x["line"].alias("line"), stretch(at, step).alias("of")) for step in (1, -1)))
        return F.when(x["size"] < MIN_WORDS, found)

    stretches = F.flatten(F.filter(F.transform("sized", both), lambda x: x.isNotNull()))
    lines = docs.select("doc_id", cleaned.alias("cleaned")).select("doc_id", sized.alias("sized")).select("doc_id", F.explode(stretches).alias("x"))
    return lines.where(F.col("x.of.size") >= MIN_WORDS).select("doc_id", "x.line", F.col("x.of.a").alias("a"), F.col("x.of.b").alias("b"))


def _part(words: Column) -> Column:
    """The first words of ``value``, or the last ones if the number is negative."""
    return F.call_function("substring_index", F.col("value"), F.lit(" "), words.cast("int"))


def _halves() -> list[Column]:
    """Hashes of the first and last half, for pairs of equal length and for pairs with a line one word longer or shorter."""
    out = []
    for shorter in (F.col("n"), F.col("n") - 1):
        half = F.floor(shorter / 2)
        out.append(F.xxhash64(shorter, F.lit(0), _part(half)))
        out.append(F.xxhash64(shorter, F.lit(1), _part(half - shorter)))
    return out


def _worked_out(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns whose values later steps read but don't compute again.

    Spark copies an expression into the lambda functions that use it, where it
    would run once for every element. It doesn't copy the output of explode.
    """
    one = F.explode(F.array(F.struct(*(value.alias(name) for name, value in columns.items())))).alias("_one")
    return rows.select(*(c for c in rows.columns if c not in columns), one).select("*", "_one.*").drop("_one")


def _running_xor(values: Column) -> Column:
    """XOR of the first 0, 1, 2, ... values of a short array."""
    nothing = F.array(F.lit(0).cast("long"))
    return F.aggregate(values, nothing, lambda done, x: F.concat(done, F.array(F.element_at(done, -1).bitwiseXOR(x))))


def _with_running_xor(lines: DataFrame, hashes: dict[str, Column]) -> DataFrame:
    """Add columns with the XOR of the first 0, 1, 2, ... values of long arrays.

    Sums run within blocks and over the blocks, so the work grows with the
    length.
    """

    def blocks(name: str) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(name) - 1) / BLOCK).cast("int"))
        return F.transform(starts, lambda k: _running_xor(F.slice(name, k * BLOCK + 1, F.lit(BLOCK))))

    out = _worked_out(lines, hashes)
    out = _worked_out(out, {f"{name}_blocks": blocks(name) for name in hashes})
    out = _worked_out(out, {f"{name}_before": _running_xor(F.transform(f"{name}_blocks", lambda block: F.element_at(block, -1))) for name in hashes})
    within = {
        name: F.zip_with(f"{name}_blocks", F.slice(f"{name}_before", F.lit(1), F.size(f"{name}_blocks")), lambda block, done: F.transform(
            F.slice(block, F.lit(2), F.lit(BLOCK)), lambda x: x.bitwiseXOR(done)))
        for name in hashes
    }
    out = _worked_out(out, {name: F.concat(F.array(F.lit(0).cast("long")), F.flatten(values)) for name, values in within.items()})
    return out.drop(*(f"{name}_{step}" for name in hashes for step in ("blocks", "before")))


def _with_neighbourhood(lines: DataFrame) -> DataFrame:
    """Add ``keys`` of all lines that arise by taking the word at a place out, or by leaving room for one there.

    A key stands for the words before a place and those after it. It is made
    from sums over hashes of a word and its place, once as it is and once moved
    up by one.
    """
    split = _worked_out(lines, {"words": F.split("value", " ")})
    sums = _with_running_xor(split, {
        "here": F.transform("words", lambda w, k: F.xxhash64(w, k + 1)), "moved": F.transform("words", lambda w, k: F.xxhash64(w, k)),
    })

    def key(at: Column, of: str, last: Column) -> Column:
        after = F.element_at(of, -1).bitwiseXOR(F.get(of, last))
        return F.xxhash64(at, F.get("here", at - 1), after)

    taken_out = F.transform(F.sequence(F.lit(1), F.col("n")), lambda at: key(at, "moved", at))
    room_left = F.transform(F.sequence(F.lit(1), F.col("n") + 1), lambda at: key(at, "here", at - 1))
    return sums.withColumn("keys", F.concat(taken_out, room_left)).drop("words", "here", "moved")


def _letters() -> Column:
    """One letter for each word, so that an edit distance of letters is one of words."""
    alphabet = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
    words = F.split("value", " ")
    return F.array_join(F.transform(words, lambda w: F.substring(alphabet, F.pmod(F.xxhash64(w), F.lit(64)).cast("int") + 1, F.lit(1))), "")


def near_repeats(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """(doc_id, line) of distinct lines within one word of an earlier one."""
    halves = distinct.where("halves IS NOT NULL").select("doc_id", "line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    places = stored(halves.join(shared, "half").groupBy("doc_id").agg(F.collect_set("line").alias("lines")), "half-shared")
    candidates = texts.join(if_small(places, BROADCAST_ROWS), "doc_id").select(
        "doc_id", F.explode("lines").alias("line"), F.split("text", "\n").alias("all")
    ).select("doc_id", "line", _clean(F.element_at("all", F.col("line") + 1)).alias("value"))
    candidates = candidates.withColumn("value", _spaced(F.col("value")))
    candidates = stored(candidates.withColumn("n", _n_words(F.col("value"))), "candidate-lines")
    keys = stored(_with_neighbourhood(candidates).select(F.struct("doc_id", "line").alias("at"), F.explode("keys").alias("key")), "line-keys")
    earliest = keys.groupBy("key").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last").select("key", "first")
    earliest = stored(earliest, "shared-keys")
    pairs = keys.join(if_small(earliest, BROADCAST_ROWS), "key").where("first < at").groupBy("at").agg(F.min("first").alias("first"))
    letters = candidates.select(F.struct("doc_id", "line").alias("at"), _letters().alias("letters"))
    both = pairs.join(letters, "at").join(letters.toDF("first", "first_letters"), "first")
    return both.where(F.levenshtein("letters", "first_letters", 1) >= 0).select("at.doc_id", "at.line")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, lines): numbers from 0 of the lines to remove from each document that has any."""
    texts = docs.select("doc_id", "text").where("text IS NOT NULL AND doc_id IS NOT NULL")
    near = F.when(F.col("near"), F.array(*_halves()))
    long = _lines(texts).withColumn("near", _has_size(F.col("value"), NEAR_WORDS)).withColumn("value", _spaced(F.col("value")))
    long = long.withColumn("n", _n_words(F.col("value"))).withColumn("halves", near)
    short = _short_lines(texts).withColumn("halves", F.lit(None).cast("array<bigint>"))
    # Hashes are a small part of the texts; storing them saves a second look at every line.
    every = stored(long.select("doc_id", "line", "a", "b", "halves").unionByName(short), "line-hashes")
    seen = every.select("a", "b", F.struct("doc_id", "line", "halves").alias("at"))
    distinct = seen.groupBy("a", "b").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    distinct = stored(distinct.select("a", "b", "first.*", "n"), "distinct-lines")
    near = near_repeats(texts, distinct).withColumn("near", F.lit(True))
    # Lines that occur once and have no near repeat need no further look.
    repeats = distinct.drop("halves").join(near, ["doc_id", "line"], "left").where("n > 1 OR near")
    repeats = stored(repeats.select("a", "b", F.struct("doc_id", "line").alias("first"), F.coalesce("near", F.lit(False)).alias("near")), "repeats")
    again = every.drop("halves").join(if_small(repeats, BROADCAST_ROWS), ["a", "b"]).where(F.col("near") | (F.struct("doc_id", "line") > F.col("first")))
    return again.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with repeated lines taken out of ``text``, and the number of lines removed as ``lines_removed``.

    A line goes if an earlier one, by doc_id and then by place, is the same but
    for blanks at its ends, or differs in one word and both have NEAR_WORDS or
    more. Words are what stands between single spaces; in scripts without
    spaces, CHARACTERS characters count as one, and near repeats differ in one
    character. A line under MIN_WORDS words goes if it and the lines after or
    before it, up to that length, repeat an earlier stretch of lines exactly.
    Earlier lines count even if they go themselves. Lines without a word stay, as
    do null and empty texts and rows without an id. An id stands for one text. A
    column of ``docs`` that is called ``lines_removed`` gives way to the count.
    """
    found = stored(repeated_lines(docs), "removed-lines")
    lines, gone = F.split(docs["text"], "\n"), found["lines"]
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    text = F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")
    joined = docs.join(if_small(found, BROADCAST_ROWS), docs["doc_id"] == found["doc_id"], "left")
    return joined.select(
        *(
            F.when(gone.isNull(), docs["text"]).otherwise(text).alias("text") if c == "text" else docs[c]
            for c in docs.columns if c.lower() != "lines_removed"
        ),
        F.coalesce(F.size(gone), F.lit(0)).alias("lines_removed"),
    )
