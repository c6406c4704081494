"""Language identification with a bidirectional gated recurrent network over bytes.

Each text is cut into segments of ``STEPS`` bytes that run through the network
side by side, one array column per segment, so long texts need no more memory
than short ones. Every byte gets a probability for each language; a document
takes the language with the largest sum of log probabilities over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import fold, per_batch, stored
from .words import slices, text_bytes

STEPS, UNITS, COLUMNS = 64, 8, 2048
SAMPLE_PER_LANGUAGE = 300
UNKNOWN = "und"


def _gate(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1.0
    x *= 0.5
    return x


@dataclass
class LanguageModel:
    """Weights of both directions: bytes to gates, units to gates; then units to languages.

    Gates are update, reset and candidate, ``UNITS`` rows each.
    """

    languages: list[str]
    weights: dict[str, np.ndarray]

    def run(self, data: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Unit values at each step (steps, units, segments) in one direction."""
        table, inner = self.weights["in_" + way], self.weights["hh_" + way]
        steps, width = data.shape
        out = np.empty((steps, UNITS, width), np.float32)
        h = np.zeros((UNITS, width), np.float32)
        for t in range(steps) if way == "right" else range(steps - 1, -1, -1):
            x = table.take(data[t], axis=1)
            gates = _gate(inner[: 2 * UNITS] @ h + x[: 2 * UNITS])
            update, reset = gates[:UNITS], gates[UNITS:]
            new = np.tanh(inner[2 * UNITS :] @ (reset * h) + x[2 * UNITS :])
            if keep is not None:
                keep.append((t, h, update, reset, new))
            h = h + update * (new - h)
            out[t] = h
        return out

    def log_probabilities(self, data: np.ndarray) -> np.ndarray:
        """Log probability of each language at each position: (steps, languages, segments)."""
        w = self.weights["out"]
        score = w[:, :UNITS] @ self.run(data, "right") + w[:, UNITS:-1] @ self.run(data, "left") + w[:, -1:]
        score -= score.max(1, keepdims=True)
        return score - np.log(np.exp(score).sum(1, keepdims=True))

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean log probability of each language over the bytes of each text."""
        sizes = np.diff(offsets)
        parts = -(-sizes // STEPS)
        text_of = np.repeat(np.arange(len(sizes)), parts)
        begin = offsets[text_of] + (np.arange(len(text_of)) - np.repeat(np.cumsum(parts) - parts, parts)) * STEPS
        length = np.minimum(STEPS, offsets[text_of + 1] - begin)
        total = np.zeros((len(sizes), len(self.languages)))
        for k in range(0, len(begin), COLUMNS):
            at = begin[k : k + COLUMNS]
            place = at + np.arange(STEPS)[:, None]
            inside = np.arange(STEPS)[:, None] < length[k : k + COLUMNS]
            seen = self.log_probabilities(np.where(inside, data[np.minimum(place, len(data) - 1)], 0))
            sums = (seen * inside[:, None]).sum(0)
            for j in range(len(self.languages)):
                total[:, j] += np.bincount(text_of[k : k + COLUMNS], sums[j], len(sizes))
        return total / np.maximum(sizes, 1)[:, None]


def train(sample: list[tuple[str, str]], rounds: int = 260, width: int = 256, seed: int = 5) -> LanguageModel:
    """Learn from (text, language) pairs by backpropagation through time."""
    languages = sorted({lang for _, lang in sample})
    rng = np.random.default_rng(seed)
    weights = {"out": rng.normal(0, 0.2, (len(languages), 2 * UNITS + 1)).astype(np.float32)}
    for way in ("right", "left"):
        weights["in_" + way] = rng.normal(0, 0.3, (3 * UNITS, 256)).astype(np.float32)
        weights["hh_" + way] = rng.normal(0, 0.3, (3 * UNITS, UNITS)).astype(np.float32)
    model = LanguageModel(languages, weights)
    if len(languages) < 2:
        return model
    pools = []
    for lang in languages:
        data = np.frombuffer("\n".join(t for t, own in sample if own == lang).encode(), np.uint8)
        pools.append(np.resize(data, max(len(data), STEPS + 1)))
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    label = np.arange(width) % len(languages)
    for step in range(1, rounds + 1):
        begin = [rng.integers(0, len(pools[j]) - STEPS) for j in label]
        data = np.stack([pools[j][b : b + STEPS] for j, b in zip(label, begin, strict=True)], axis=1)
        slopes = _slopes(model, data, label)
        for k, slope in slopes.items():
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope**2 - square[k])
            pace = 0.03 * min(1.0, 2 - 2 * step / rounds)
            weights[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
    return model


def _slopes(model: LanguageModel, data: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean cross-entropy over all positions."""
    steps, width = data.shape
    w, kept, units = model.weights, {}, {}
    for way in ("right", "left"):
        kept[way] = []
        units[way] = model.run(data, way, kept[way])
    both = np.concatenate([units["right"], units["left"], np.ones((steps, 1, width), np.float32)], axis=1)
    score = w["out"] @ both
    score = np.exp(score - score.max(1, keepdims=True))
    error = score / score.sum(1, keepdims=True)
    error[:, label, np.arange(width)] -= 1
    error /= steps * width
    slopes = {"out": np.einsum("tls,tus->lu", error, both)}
    back = w["out"].T @ error
    for way, part in (("right", back[:, :UNITS]), ("left", back[:, UNITS:-1])):
        inner, table, d_inner = w["hh_" + way], np.zeros((256, 3 * UNITS), np.float32), np.zeros_like(w["hh_" + way])
        carry = np.zeros((UNITS, width), np.float32)
        for t, h, update, reset, new in reversed(kept[way]):
            carry = carry + part[t]
            d_new = carry * update * (1 - new**2)
            d_update = carry * (new - h) * update * (1 - update)
            through = inner[2 * UNITS :].T @ d_new
            d_reset = through * h * reset * (1 - reset)
            gates = np.concatenate([d_update, d_reset])
            d_inner[: 2 * UNITS] += gates @ h.T
            d_inner[2 * UNITS :] += d_new @ (reset * h).T
            one = np.zeros((256, width), np.float32)
            one[data[t], np.arange(width)] = 1.0
            table += one @ np.concatenate([gates, d_new]).T
            carry = carry * (1 - update) + through * reset + inner[: 2 * UNITS].T @ gates
        slopes["hh_" + way], slopes["in_" + way] = d_inner, table.T
    return slopes


def fit_language(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on at most ``per_language`` texts of each language, from the three folds of four that are open for training."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL AND text <> ''").where(fold(4) != 2)
    known = known.select("lang", "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    # Ids are chosen first, so that no task sorts texts; each task passes on at most per_language rows of a language.
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text_hash")
    ranked = known.drop("text").withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    chosen = stored(ranked.groupBy("lang", "doc_id", "text_hash").agg(F.min("place").alias("place")), "language-sample")
    found = known.join(chosen, ["lang", "doc_id", "text_hash"]).groupBy("lang", "place").agg(F.any_value("text").alias("text"))
    return train([(r.text, r.lang) for r in sorted(found.toLocalIterator(), key=lambda r: (r.lang, r.place))])


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if no language was learned. Repeated rows give repeated results.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch):
                text = part.column("text")
                lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best, score = np.full(len(text), len(names) - 1), np.zeros(len(text))
                if model.languages and lettered.any():
                    mean = model.documents(*text_bytes(text))
                    share = np.exp(mean - mean.max(1, keepdims=True))
                    share /= share.sum(1, keepdims=True)
                    best = np.where(lettered, share.argmax(1), best)
                    score = np.where(lettered, share.max(1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return per_batch(docs.select(F.col("doc_id").cast("long"), "text"), task, "doc_id long, lang_pred string, score double")


def languages(docs: DataFrame) -> DataFrame:
    """Predicted language and held-out flag of every document."""
    return predict_language(docs, fit_language(docs)).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")
