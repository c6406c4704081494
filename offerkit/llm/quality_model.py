"""Document quality from line labels of a linear-chain conditional random field.

Each line is good or bad. A line's features are the shares of symbols,
capitals, digits, shouting and repeated words in it, and the same of the lines
before and after it. The lines' probabilities, weighted by length, give the
quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chain import Chain, fit, logistic, sigmoid
from .store import fold, labelled_sample, per_batch
from .words import Words, mix, slices

SAMPLE_ROWS = 1500
#: Score from which a document counts as good.
GOOD = 0.3

_CLASSES = {
    "symbols": b"#*$%&|<>", "capitals": bytes(range(65, 91)), "digits": b"0123456789", "shouts": b"!?",
    "marks": b".,;:()[]{}\"'/\\-_=+~^`@",
}

#: Fourteen measures of a line, of the one before and of the one after, and a constant.
N_FEATURES = 3 * 14 + 1


class Lines:
    """Lines with at least one word, of a slice of texts: their text, word count and features."""

    def __init__(self, column: pa.Array):
        words = Words(column)
        self.texts = len(words.counts)
        breaks = np.flatnonzero(words.data == 10)
        # A word's line: how many texts and line breaks begin before it.
        line = np.searchsorted(breaks, words.starts) + words.text_of
        new = np.append(True, line[1:] != line[:-1])[: len(line)]
        at = np.flatnonzero(new)
        ends = np.append(at[1:], len(line))[: len(at)]
        self.text_of, self.size = words.text_of[at], ends - at
        self.first = np.append(True, self.text_of[1:] != self.text_of[:-1])[: len(at)]
        if not len(at):
            self.features = np.zeros((0, N_FEATURES))
            return
        begin, end = words.starts[at], words.ends[ends - 1]
        columns = []
        for members in _CLASSES.values():
            table = np.zeros(256, np.int64)
            table[list(members)] = 1
            total = np.concatenate([[0], np.cumsum(table[words.data])])
            columns.append((total[end] - total[begin]) / (end - begin))
        of = np.repeat(np.arange(len(at)), self.size)
        again = np.zeros(len(line))
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
        _, kept = np.unique(mix(words.hashes + mix(of.astype(np.uint64))), return_index=True)
        columns.append(np.bincount(of, again, len(at)) / self.size)
        columns.append(1 - np.bincount(of[kept], minlength=len(at)) / self.size)
        own = np.column_stack([*(np.minimum(1.0, 8 * c) for c in columns[:5]), *columns, np.minimum(1.0, self.size / 20), (end - begin) / self.size / 10])
        last = np.append(self.first[1:], True)
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        before[self.first], after[last] = own[self.first], own[last]
        self.features = np.column_stack([own, before, after, np.ones(len(at))])


@dataclass
class QualityModel:
    weights: np.ndarray
    chain: Chain
    document: np.ndarray

    def lines(self, lines: Lines) -> np.ndarray:
        """Probability of being good, for every line."""
        return self.chain.marginals(lines.features @ self.weights, lines.first)

    def documents(self, lines: Lines, good: np.ndarray) -> np.ndarray:
        return sigmoid(np.column_stack([_summary(lines, good), np.ones(lines.texts)]) @ self.document)


def _summary(lines: Lines, good: np.ndarray) -> np.ndarray:
    """Length-weighted share of good lines, and whether there is any line."""
    total = np.bincount(lines.text_of, lines.size, lines.texts)
    share = np.bincount(lines.text_of, lines.size * good, lines.texts) / np.maximum(total, 1)
    return np.column_stack([share, np.sqrt(np.maximum(0.0, 1 - share)), total == 0])


def train(sample: list[tuple[str, int]]) -> QualityModel:
    """Learn from (text, label) pairs. Lines begin with their document's label; bad documents may keep good lines."""
    lines = Lines(pa.array([t for t, _ in sample], pa.large_string()))
    label = np.array([y for _, y in sample], np.float64)
    if len(set(label.tolist())) < 2 or not len(lines.first):
        only = 30.0 if len(label) and label.mean() > 0.5 else 0.0
        return QualityModel(np.zeros(N_FEATURES), Chain(np.zeros((2, 2)), 0.0), np.array([0.0, 0.0, 0.0, only]))
    states = label[lines.text_of]
    for _ in range(2):
        weights, chain = fit(lambda w: lines.features @ w, lambda r: r @ lines.features, N_FEATURES, states, lines.first)
        model = QualityModel(weights, chain, np.zeros(4))
        good = model.lines(lines)
        states = np.where(label[lines.text_of] == 1, 1.0, good > 0.5)
    model.document = logistic(_summary(lines, good), label)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on at most ``sample_rows`` labelled texts outside the held-out fold."""
    return train(labelled_sample(docs, labels, "quality", sample_rows))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1), n_lines with a word and bad_lines (their numbers among those lines, from 0) of every row.

    Null, empty and blank texts have no line; they share one score. Repeated
    rows give repeated results.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lines = Lines(part.column("text"))
                good = model.lines(lines)
                count = np.bincount(lines.text_of, minlength=lines.texts)
                bad = np.flatnonzero(good < 0.5)
                n_bad = np.bincount(lines.text_of[bad], minlength=lines.texts)
                number = bad - (np.cumsum(count) - count)[lines.text_of[bad]]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(model.documents(lines, good)), pa.array(count.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_bad)]).astype(np.int32)), pa.array(number.astype(np.int32))),
                ], ["doc_id", "score", "n_lines", "bad_lines"])

    return per_batch(docs.select(F.col("doc_id").cast("long"), "text"), task, "doc_id long, score double, n_lines long, bad_lines array<int>")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores, held-out flag and decision at 0.3 for every document."""
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"), "n_lines", "bad_lines",
    )
