"""Rule-based quality checks: repetition counts and distance from ordinary text.

Ordinary text is learned from the whole corpus: for each language, the mix of
character classes and of its most common words. A document is kept if its
own mixes are close to those of at least one language, by Jensen-Shannon
distance. Documents with few words are not judged by distance, nor are those in
a language of which the corpus has too little to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .store import per_batch, stored
from .words import VISIBLE, Words, mix, slices

SYMBOLS = b"#*$%&|<>"
COMMON_WORDS = 50
#: A language is a reference if its documents have at least this many words together.
LANGUAGE_WORDS = 1000
#: Counts of common words that are held at once.
CELLS = 1 << 20
MIN_WORDS, MAX_DISTANCE = 40, 0.35
#: Character classes: other, blank, small letter, capital, digit, punctuation, symbol, non-ASCII.
_CLASS = np.zeros(256, np.int64)
for _number, _members in enumerate((b" \t\n\r", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:!?'\"()-", SYMBOLS, bytes(range(128, 256))), 1):
    _CLASS[list(_members)] = _number
CLASSES = 8


def _class_counts(words: Words) -> np.ndarray:
    """Bytes of each class in each text."""
    of = np.repeat(np.arange(len(words.counts)), np.diff(words.offsets))
    return np.bincount(of * CLASSES + _CLASS[words.data], minlength=len(words.counts) * CLASSES).reshape(-1, CLASSES)


@dataclass
class References:
    """Shares of character classes and of common words (the last one: all other words) for each language."""

    classes: np.ndarray
    common: np.ndarray  # hashes of all languages' common words, sorted
    words: np.ndarray
    languages: list[str]


def learn_references(docs: DataFrame) -> References:
    """Count classes and words of every document with a language, and keep each language's most common words."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"), exact_case=True)
                lang, names = np.unique(np.array(part.column("lang").to_pylist(), object).astype(str), return_inverse=True)[::-1]
                classes = _class_counts(words)
                for k, name in enumerate(names):
                    mine = lang == k
                    seen, count = np.unique(words.hashes[mine[words.text_of]], return_counts=True)
                    totals = [*classes[mine].sum(0), words.counts[mine].sum()]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name] * (len(seen) + len(totals))), pa.array([False] * len(seen) + [True] * len(totals)),
                        pa.array(np.concatenate([seen.view(np.int64), np.arange(len(totals))])),
                        pa.array(np.concatenate([count, totals]).astype(np.int64)),
                    ], ["lang", "total", "key", "count"])

    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = per_batch(labelled, task, "lang string, total boolean, key long, count long").groupBy("lang", "total", "key").agg(F.sum("count").alias("count"))
    counts = stored(counts, "word-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "key")
    rows: dict[str, dict[int, int]] = {}
    for r in counts.where("total").toLocalIterator():
        rows.setdefault(r.lang, {})[r.key] = r["count"]
    kept = sorted(lang for lang, t in rows.items() if t[CLASSES] >= LANGUAGE_WORDS)
    top = (
        counts.where(~F.col("total") & F.col("lang").isin(kept)).withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= COMMON_WORDS).collect()
    )
    common = np.unique(np.array([r.key for r in top], np.int64).view(np.uint64))
    share = np.zeros((len(kept), len(common) + 1))
    for r in top:
        share[kept.index(r.lang), np.searchsorted(common, np.int64(r.key).view(np.uint64))] = r["count"] / rows[r.lang][CLASSES]
    share[:, -1] = 1 - share.sum(1)
    classes = np.array([[rows[lang][k] for k in range(CLASSES)] for lang in kept], float).reshape(-1, CLASSES)
    return References(classes / np.maximum(classes.sum(1, keepdims=True), 1), common, np.maximum(share, 0), kept)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of p from q."""
    middle = (p + q) / 2

    def from_middle(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(-1)

    return np.sqrt(np.clip((from_middle(p) + from_middle(q)) / 2, 0, 1))


def nearest(words: Words, references: References) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distance from the nearest language: by character classes, and by common words."""
    if not len(references.classes):
        return np.zeros(len(words.counts)), np.zeros(len(words.counts))
    classes = _class_counts(words).astype(float)
    classes /= np.maximum(classes.sum(1, keepdims=True), 1)
    width = len(references.common) + 1
    place = np.minimum(np.searchsorted(references.common, words.hashes), width - 2)
    known = np.flatnonzero(references.common[place] == words.hashes)
    place, text_of = place[known], words.text_of[known]
    by_class = np.stack([distance(classes, q) for q in references.classes], 1)
    by_word = np.zeros_like(by_class)
    own = [np.flatnonzero(q) for q in references.words]
    rows = max(1, CELLS // width)
    for a in range(0, len(words.counts), rows):
        count = words.counts[a : a + rows]
        here = slice(*np.searchsorted(text_of, [a, a + rows]))
        mixes = np.bincount((text_of[here] - a) * width + place[here], minlength=len(count) * width).reshape(-1, width).astype(float)
        mixes[:, -1] = count - mixes.sum(1)
        mixes /= np.maximum(count, 1)[:, None]
        total = mixes.sum(1)
        for k, columns in enumerate(own):
            # Words that are common only in other languages count alike, so their sum will do.
            mine = mixes[:, columns]
            rest = np.maximum(total - mine.sum(1), 0)
            by_word[a : a + rows, k] = distance(np.column_stack([mine, rest]), np.append(references.words[k, columns], 0))
    best = (by_class + by_word).argmin(1)
    row = np.arange(len(best))
    return by_class[row, best], by_word[row, best]


def repeated_words(words: Words) -> np.ndarray:
    """Words of each text that stand in a run of five words found twice or more in it."""
    hashes, at = words.grams(5)
    keys = mix(hashes + mix(words.text_of[at].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for k in range(5):
        inside[at[twice] + k] = True
    return np.bincount(words.text_of[inside], minlength=len(words.counts))


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def quality_rules(docs: DataFrame, min_words: int = MIN_WORDS, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Counts, rule results and distances for every document.

    Null, empty and blank texts have counts of 0 and fail the length rule.
    Only the counting rules decide on documents whose language has no reference,
    and on all documents if no language has one. Repeated rows give repeated results.
    """
    references = learn_references(docs)
    comparable = F.col("lang").isNull() | F.col("lang").isin(references.languages)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_symbol, starts_char = np.isin(np.arange(256), list(SYMBOLS)), (np.arange(256) & 0xC0) != 0x80
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"), exact_case=True)

                def total(flags: np.ndarray, words: Words = words) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(flags)])[words.offsets])

                repeats = repeated_words(words)
                by_class, by_word = nearest(words, references)
                failed = (words.counts < 10) | (100 * repeats > 20 * words.counts)
                judged = part.column("judged").to_numpy(zero_copy_only=False) & (words.counts >= min_words)
                strange = judged & ((by_class + by_word) / 2 > max_distance)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in (words.counts, total((starts_char & VISIBLE)[words.data]), total(is_symbol[words.data]))),
                    pa.array([repeated_lines(t.as_py()) for t in part.column("text")], pa.int64()), pa.array(repeats.astype(np.int64)),
                    pa.array(failed), pa.array(~failed & ~strange), pa.array(by_class), pa.array(by_word),
                ], NAMES)

    return per_batch(docs.select(F.col("doc_id").cast("long"), "text", comparable.alias("judged")), task, RESULT)


RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)
NAMES = [x.split()[0] for x in RESULT.split(", ")]
