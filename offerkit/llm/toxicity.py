"""Toxic-span tagging with a linear-chain conditional random field.

Tokens are the words of a text. A token's features are its spelling and its
leading bytes, so a stem that marks abuse is found in every inflected form.
Training tokens get labels from documents that are labelled as a whole: in a
toxic document, those with a feature that hardly occurs elsewhere. The model
gives each token a probability of being toxic in its context; a document's
score follows from their sum, and offending tokens come with their offsets.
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
from .words import ALPHANUMERIC, Words, mix, slices

SAMPLE_ROWS = 2400
#: Training documents whose features are held at once.
PART = 150
#: Bytes of a word's beginning that serve as features; 0 is the whole word.
STEMS = (0, 3, 4, 5, 6, 7, 8)
#: Least number of toxic training documents with a feature, and how much more common it is there.
MIN_DOCUMENTS, MIN_LIFT = 4, 9.0
#: Documents whose tokens train the tagger; the others only lend support to features.
TAGGING_DOCUMENTS = 400
SPANS = "array<struct<start:int,end:int,probability:double>>"


def token_features(words: Words) -> np.ndarray:
    """One column of hashes for each stem length; 0 where the word is no longer than the stem."""
    out = np.zeros((len(words), len(STEMS)), np.uint64)
    length = words.ends - words.starts
    for k, stem in enumerate(STEMS):
        if stem:
            at = np.flatnonzero(length > stem)
            out[at, k] = words.span_hash(words.starts[at], words.starts[at] + stem) + np.uint64(stem)
        else:
            out[:, k] = words.hashes
    return out


@dataclass
class ToxicityModel:
    known: np.ndarray  # sorted feature hashes
    weights: np.ndarray  # of each known feature, then of none, then the constant
    chain: Chain
    document: np.ndarray

    def tokens(self, words: Words) -> np.ndarray:
        """Probability of being toxic, for every word."""
        ids = _find(self.known, token_features(words))
        scores = self.weights[ids].sum(1) + self.weights[-1]
        return self.chain.marginals(scores, _first_words(words))

    def documents(self, words: Words, tokens: np.ndarray) -> np.ndarray:
        return sigmoid(np.column_stack([_summary(words, tokens), np.ones(len(words.counts))]) @ self.document)


def _find(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Index of each hash in ``known``, or len(known)."""
    flat = hashes.ravel()
    out = np.full(len(flat), len(known))
    if len(known):
        seen = np.zeros(1 << 16, bool)
        seen[known >> np.uint64(48)] = True
        at = np.flatnonzero(seen[flat >> np.uint64(48)])
        place = np.minimum(np.searchsorted(known, flat[at]), len(known) - 1)
        hit = known[place] == flat[at]
        out[at[hit]] = place[hit]
    return out.reshape(hashes.shape)


def _summary(words: Words, tokens: np.ndarray) -> np.ndarray:
    """What a document's score is made from: expected toxic tokens, as such and for its length."""
    expected = np.diff(np.concatenate([[0.0], np.cumsum(tokens)])[words.firsts])
    expected = np.maximum(expected, 0.0)
    return np.column_stack([np.log1p(4 * expected), np.log1p(500 * expected / (words.counts + 20.0)), np.log1p(words.counts) / 5])


def _parts(texts: list[str]) -> Iterator[Words]:
    for k in range(0, len(texts), PART):
        yield Words(pa.array(texts[k : k + PART], pa.large_string()), ALPHANUMERIC)


def _support(texts: list[str], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Features, in how many documents each occurs, and the number of documents.

    Documents that share their smallest run of words are copies of each other and count once.
    """
    pairs, hashes, sources = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], set()
    for words in _parts(texts):
        source = words.span_hash(words.offsets[:-1], words.offsets[1:])
        grams, at = words.grams(5)
        some, begin = np.unique(words.text_of[at], return_index=True)
        if len(some):
            source[some] = np.minimum.reduceat(grams, begin)
        sources.update(source.tolist())
        found, of = token_features(words).ravel(), np.repeat(source[words.text_of], len(STEMS))
        keep = found != 0
        if known is not None:
            keep &= _find(known, found) < len(known)
        pair, once = np.unique(mix(found[keep] + mix(of[keep])), return_index=True)
        pairs.append(pair)
        hashes.append(found[keep][once])
    _, once = np.unique(np.concatenate(pairs), return_index=True)
    return *np.unique(np.concatenate(hashes)[once], return_counts=True), len(sources)


def _first_words(words: Words) -> np.ndarray:
    first = np.zeros(len(words), bool)
    first[words.firsts[:-1][words.counts > 0]] = True
    return first


def train(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Learn from (text, label) pairs; repeated texts count once. Without both labels every score is 0."""
    labels = dict(sample)
    texts = [[t for t, y in labels.items() if y == label] for label in (0, 1)]
    if not all(texts):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(2), Chain(np.zeros((2, 2)), 0.0), np.array([0, 0, 0, -30.0]))
    known, count, n1 = _support(texts[1])
    known, count = known[count >= MIN_DOCUMENTS], count[count >= MIN_DOCUMENTS]
    found, clean, n0 = _support(texts[0], known)
    elsewhere = np.zeros(len(known))
    elsewhere[np.searchsorted(known, found)] = clean
    known = known[count / n1 >= MIN_LIFT * (elsewhere + 0.5) / n0]

    chosen = [own[: TAGGING_DOCUMENTS // 2] for own in texts]
    words = Words(pa.array(chosen[0] + chosen[1], pa.large_string()), ALPHANUMERIC)
    ids, size = _find(known, token_features(words)), len(known) + 2
    marked = np.flatnonzero((ids < len(known)).any(1))
    states = np.zeros(len(words))
    states[marked] = words.text_of[marked] >= len(chosen[0])

    def pull(residual: np.ndarray) -> np.ndarray:
        out = np.zeros(size)
        out[: len(known) + 1] = np.bincount(ids[marked].ravel(), np.repeat(residual[marked], len(STEMS)), len(known) + 1)
        out[-2:] = 0.0, residual.sum()
        return out

    weights, chain = fit(lambda w: w[ids].sum(1) + w[-1], pull, size, states, _first_words(words))
    weights[-2] = 0.0
    model = ToxicityModel(known, weights, chain, np.zeros(4))
    summary = np.concatenate([_summary(part, model.tokens(part)) for own in texts for part in _parts(own)])
    model.document = logistic(summary, np.repeat([0.0, 1.0], [len(own) for own in texts]))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled texts outside the held-out fold."""
    return train(labelled_sample(docs, labels, "toxic", sample_rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1), n_tokens, n_toxic and the spans of toxic tokens (character offsets) of every row.

    Null and empty texts have no tokens: they get the score of a text without
    toxic tokens, and no spans. Repeated rows give repeated results.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"), ALPHANUMERIC)
                tokens = model.tokens(words)
                score = model.documents(words, tokens)
                hit = np.flatnonzero(tokens >= 0.5)
                count = np.bincount(words.text_of[hit], minlength=len(score))
                # Byte positions become character positions by leaving out continuation bytes.
                chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                base = chars[words.offsets[words.text_of[hit]]]
                spans = pa.StructArray.from_arrays([
                    pa.array((chars[words.starts[hit]] - base).astype(np.int32)),
                    pa.array((chars[words.ends[hit]] - base).astype(np.int32)), pa.array(tokens[hit]),
                ], ["start", "end", "probability"])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(score), pa.array(words.counts.astype(np.int64)), pa.array(count.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32)), spans),
                ], ["doc_id", "score", "n_tokens", "n_toxic", "spans"])

    return per_batch(docs.select(F.col("doc_id").cast("long"), "text"), task, f"doc_id long, score double, n_tokens long, n_toxic long, spans {SPANS}")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"), ALPHANUMERIC)
                yield part.filter(pa.array(model.documents(words, model.tokens(words)) < threshold))

    return per_batch(docs, task, docs.schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores, held-out flag and decision at 0.5 for every document."""
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_toxic", "spans",
    )
