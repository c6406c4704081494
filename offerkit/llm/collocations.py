"""Word groups that stand together more often than their parts would by chance.

Frequent phrases are found level by level. Every part of a frequent phrase is
frequent, so a pass over the texts with a trie of the frequent phrases of one
length does two things: it counts them, and it nominates phrases that are one
word longer among their places. Joining phrases on the words they share would
list far more candidates than ever occur.

In each task all places of a slice of text advance through the trie at once,
symbol by symbol; the states they end in are counted in bulk, and the tasks'
counts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerkit.operators.ordering import with_global_position

from .store import per_batch, stored
from .words import Words, mix, slices

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
#: Phrases of one trie. A larger level takes one pass over the texts for each trie.
TRIE_PHRASES = 500_000
#: Nominations that a task holds before it hands them on.
HELD = 1_000_000

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAKS
_WORD[[0x20, 0x09]] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Nodes with more branches get a stretch of the arrays of their own.
_WIDE = 16
_TRIES = 20


class Trie:
    """Double-array trie over phrases of one length, whose words are spelled in bytes of their number.

    The branch of node ``s`` for byte ``b`` is ``base[s] + b`` if ``check`` there is ``s``.
    """

    def __init__(self, keys: np.ndarray):
        """``keys`` has a row for each phrase and a column for each word."""
        self.phrases, self.length = keys.shape
        self.words = np.unique(keys)
        self.width = max(1, (max(len(self.words) - 1, 0).bit_length() + 7) // 8)
        codes = np.searchsorted(self.words, keys)
        spelled = np.stack([codes >> 8 * (self.width - 1 - s) & 255 for s in range(self.width)], 2).reshape(self.phrases, -1)
        order = np.lexsort(spelled.T[::-1])
        spelled = spelled[order]
        self.check = np.full(1, -2, np.int32)
        self.base = np.zeros(1, np.int32)
        node, differs = np.zeros(self.phrases, np.int64), np.zeros(self.phrases, bool)
        for symbols in spelled.T:
            differs = differs | np.append(True, symbols[1:] != symbols[:-1])[: self.phrases]
            first = np.flatnonzero(differs)
            slots = self._place(node[first], symbols[first])
            node = slots[np.cumsum(differs) - 1] if self.phrases else node
        # The last node of a phrase has no branches; it holds the phrase's row.
        self.base[node] = order

    def _place(self, parent: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Find room for the branches of each node, which stand together, and return their slots."""
        nodes, of, fan = np.unique(parent, return_inverse=True, return_counts=True)
        start = np.full(len(nodes), -1, np.int64)
        end, random = len(self.check), np.random.default_rng(len(nodes))
        room = 3 * int(fan[fan <= _WIDE].sum()) + 256
        taken = np.zeros(room + 256, bool)
        for size in range(_WIDE, 0, -1):
            for _ in range(_TRIES):
                left = np.flatnonzero((fan == size) & (start < 0))
                if not len(left):
                    break
                guess = np.full(len(nodes), -1, np.int64)
                guess[left] = random.integers(0, room, len(left))
                edges = np.flatnonzero(guess[of] >= 0)
                slots = guess[of[edges]] + symbol[edges]
                claim = np.zeros(len(taken), np.int64)
                claim[slots] = of[edges]
                clash = taken[slots] | (claim[slots] != of[edges])
                fits = np.setdiff1d(left, of[edges[clash]])
                start[fits] = guess[fits]
                taken[slots[np.isin(of[edges], fits)]] = True
        own = np.flatnonzero(start < 0)
        start[own] = len(taken) + 256 * np.arange(len(own))
        slots = end + start[of] + symbol
        more = len(taken) + 256 * (len(own) + 1)
        self.check = np.append(self.check, np.full(more, -1, np.int32))
        self.base = np.append(self.base, np.zeros(more, np.int32))
        self.check[slots], self.base[nodes] = parent, end + start
        return slots

    def rows(self, keys: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """The phrase that begins at each word, or -1. ``follows`` tells whether the next word belongs to the same piece."""
        found = np.full(len(keys), -1, np.int64)
        if not self.phrases or not len(keys):
            return found
        code = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        code[self.words[code] != keys] = -1
        at = np.arange(len(keys))
        state = np.zeros(len(keys), np.int64)
        for word in range(self.length):
            if word:
                on = follows[at + word - 1]
                at, state = at[on], state[on]
            known = code[at + word] >= 0
            at, state = at[known], state[known]
            for s in range(self.width):
                to = self.base[state] + (code[at + word] >> 8 * (self.width - 1 - s) & 255)
                on = self.check[to] == state
                at, state = at[on], to[on]
        found[at] = self.base[state]
        return found


def _keyed(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a slice, their keys, which differ by language, and whether the next word follows in the same piece."""
    words = Words(part.column("text"), _WORD)
    language = part.column("language").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    keys = mix(words.hashes ^ (language * _STEP)[words.text_of])
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[words.data], dtype=np.int32)])
    follows = np.zeros(len(keys), bool)
    follows[:-1] = (breaks[words.starts[1:]] == breaks[words.ends[:-1]]) & (words.text_of[1:] == words.text_of[:-1])
    return words, keys, follows


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), "text").where("text IS NOT NULL")


def count_words(texts: DataFrame) -> DataFrame:
    """lang, word, key and n of every word; the row without a word has the number of all words of the language."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, keys, _ = _keyed(part)
                lower = words.data | np.where((words.data >= 65) & (words.data <= 90), 32, 0).astype(np.uint8)
                lower = lower.tobytes()
                unique, first, n = np.unique(keys, return_index=True, return_counts=True)
                spelled = [lower[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    part.column("lang").take(pa.array(words.text_of[first])), pa.array(spelled, pa.binary()).cast(pa.string()),
                    pa.array(unique.view(np.int64)), pa.array(n.astype(np.int64)),
                ], ["lang", "word", "key", "n"])
                yield pa.RecordBatch.from_arrays([
                    part.column("lang"), pa.nulls(part.num_rows, pa.string()), pa.nulls(part.num_rows, pa.int64()), pa.array(words.counts.astype(np.int64)),
                ], ["lang", "word", "key", "n"])

    found = per_batch(texts, task, "lang string, word string, key long, n long")
    return found.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def _scan(texts: DataFrame, keys: np.ndarray, first: int, whole: bool) -> DataFrame:
    """One pass over the texts with one trie of the phrases numbered from ``first``.

    Gives (number, n) of its phrases, and (number, next, n) of phrases that go
    on with a word, where ``next`` is the word's key. If the trie is ``whole``,
    with all frequent phrases of its length, a longer phrase is only nominated
    where its last words are frequent too, and ``next`` is the number of these:
    small numbers take half the room of keys in a shuffle.
    """
    trie = Trie(keys)
    longer = trie.length < LONGEST

    def rows(row: np.ndarray, following: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
        following = pa.nulls(len(row), pa.int64()) if following is None else pa.array(following.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(row + first), following, pa.array(n.astype(np.int64))], ["number", "next", "n"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(trie.phrases, np.int64)
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            both, row, word, n = (np.concatenate(x) for x in zip(*held, strict=True))
            unique, one, of = np.unique(both, return_index=True, return_inverse=True)
            return unique, row[one], word[one], np.bincount(of, n, len(unique)).astype(np.int64)

        for batch in batches:
            for part in slices(batch):
                _, words, follows = _keyed(part)
                row = trie.rows(words, follows)
                total += np.bincount(row[row >= 0], minlength=trie.phrases)
                if not longer:
                    continue
                at = np.flatnonzero(row[: max(0, len(row) - trie.length)] >= 0)
                at = at[follows[at + trie.length - 1]]
                if whole:
                    at = at[row[at + 1] >= 0]
                word = (row[at + 1] + first).astype(np.uint64) if whole else words[at + trie.length]
                both, one, n = np.unique(mix(word + row[at].astype(np.uint64) * _STEP), return_index=True, return_counts=True)
                held.append((both, row[at][one], word[one], n))
                if sum(len(x[0]) for x in held) > HELD:
                    held = [merged()]
                    if len(held[0][0]) > HELD // 2:
                        _, at, word, n = held.pop()
                        yield rows(at, word, n)
        if held:
            _, at, word, n = merged()
            yield rows(at, word, n)
        seen = np.flatnonzero(total)
        yield rows(seen, None, total[seen])

    return per_batch(texts, task, "number long, next long, n long")


def frequent_phrases(texts: DataFrame, words: DataFrame, min_count: int = MIN_COUNT, trie_phrases: int = TRIE_PHRASES) -> list[DataFrame]:
    """Tables of the phrases of 1, 2, ... LONGEST words that occur ``min_count`` times or more: id, lang, phrase, keys and n.

    A phrase's id follows from its words' keys, see ``phrase_id``.
    """
    level = words.select(F.col("key").alias("id"), "lang", F.col("word").alias("phrase"), F.array("key").alias("keys"))
    levels = []
    while True:
        level = stored(with_global_position(level, ["id"], "number"), "phrases")
        size = level.count()
        if not size:
            return levels
        whole, scans = size <= trie_phrases, []
        for first in range(1, size + 1, trie_phrases):
            block = level.where(F.col("number").between(first, first + trie_phrases - 1)).select("number", "keys").toArrow().sort_by("number")
            keys = block.column("keys").combine_chunks().flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            scans.append(_scan(texts, keys.reshape(block.num_rows, -1), first, whole))
        found = reduce(DataFrame.unionByName, scans).groupBy("number", "next").agg(F.sum("n").alias("n"))
        found = stored(found.where(F.col("n") >= min_count), "phrase-counts")
        levels.append(level.join(found.where("next IS NULL").select("number", "n"), "number").drop("number"))
        if len(levels) == LONGEST:
            return levels
        longer = found.where("next IS NOT NULL").select("number", "next").join(level, "number")
        if whole:
            longer = longer.join(level.select(F.col("number").alias("next"), F.element_at("keys", -1).alias("key")), "next")
        else:
            longer = longer.withColumn("key", F.col("next"))
        level = longer.join(words.select("key", "word"), "key").select(
            F.xxhash64("id", "key").alias("id"), "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.concat("keys", F.array("key")).alias("keys"),
        )


def phrase_id(first: int, last: int) -> Column:
    """Id of the phrase made of a run of ``keys``, last included."""
    return reduce(F.xxhash64, [F.get("keys", F.lit(k)) for k in range(first, last + 1)])


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of 2 to LONGEST words of each language: lang, rank, phrase, a, l, r, n and score.

    Words are what stands between spaces, tabs and the marks ``.,;:!?`` or line
    ends, which no phrase crosses; A-Z count as a-z. ``a`` is how often the
    phrase occurs, ``n`` how many words the language has. The score is
    1000 a n / (l r), rounded down, with the counts ``l`` and ``r`` of the two
    parts at the cut that gives the lowest score (the earliest of equal ones).
    Phrases need ``min_count`` places, and go if a longer phrase around them
    occurs as often. Equal scores are ordered by count, then by text.

    Documents without a language form the language ``und``. Null and empty
    texts have no words; repeated rows count each time. An empty table, or one
    without frequent phrases, gives no rows. Words are told apart by 64-bit hashes.
    """
    texts = _texts(docs)
    counted = stored(count_words(texts).where(F.col("word").isNull() | (F.col("n") >= min_count)), "word-counts")
    levels = frequent_phrases(texts, counted.where("word IS NOT NULL").drop("n"), min_count, trie_phrases)
    if len(levels) < 2:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    counts = reduce(DataFrame.unionByName, (level.select("id", "n") for level in levels))
    counts = stored(counts, "phrase-totals")
    cuts, around = [], []
    for size, level in enumerate(levels[1:], 2):
        cut = F.explode(F.array(*(
            F.struct(F.lit(k).alias("k"), phrase_id(0, k - 1).alias("left"), phrase_id(k, size - 1).alias("right")) for k in range(1, size)
        )))
        cuts.append(level.select("id", "lang", "phrase", F.col("n").alias("a"), cut.alias("cut")))
        if size > 2:
            around.append(level.select(F.explode(F.array(phrase_id(0, size - 2), phrase_id(1, size - 1))).alias("id"), F.col("n").alias("longer")))
    parts = reduce(DataFrame.unionByName, cuts)
    parts = parts.join(counts.select(F.col("id").alias("left_id"), F.col("n").alias("l")), F.col("cut.left") == F.col("left_id"))
    parts = parts.join(counts.select(F.col("id").alias("right_id"), F.col("n").alias("r")), F.col("cut.right") == F.col("right_id"))
    totals = counted.where("word IS NULL").select("lang", F.col("n"))
    exact = "CAST(CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0))) AS BIGINT)"
    scored = parts.join(totals, "lang").withColumn("score", F.expr(exact)).groupBy("id", "lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut.k", "l", "r")).alias("worst"),
    )
    if around:
        covered = reduce(DataFrame.unionByName, around).groupBy("id").agg(F.max("longer").alias("longer"))
        scored = scored.join(covered, "id", "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
