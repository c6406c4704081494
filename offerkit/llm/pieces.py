"""Sampled subword segmentation with a SentencePiece vocabulary, and its exact inverse.

All ways to spell a word with pieces form a lattice. A forward pass sums the
weights of all spellings up to each byte (filtering); a backward pass then draws
one piece after another in proportion to those sums (sampling). Draws come from
a hash of the row's key and the place in the text, so a row is always segmented
alike. Words are independent of each other, so each distinct word of a slice is
filtered once, side by side with all others.

Pieces are spelled in bytes and every byte has a piece of its own, so decoding
gives back the very text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import per_batch
from .words import Words, mix, slices

SLICE = 1 << 19
#: Bytes of a word beyond which it is cut at places that no piece spans. This saves time and changes no draw.
LONG_WORD = 128
#: Weight of a piece that spells a single byte; it is used where no other piece fits.
BYTE_WEIGHT = 1e-9
_SPACE, _BREAK = 0x20, 0x0A


@dataclass
class Vocabulary:
    """Pieces as bytes, by id (empty for control pieces), and a lookup from their hashes."""

    spelled: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    lengths: list[int]
    bytes_ids: np.ndarray

    @staticmethod
    def load(path: str, smoothing: float = 0.7) -> Vocabulary:
        """Read a SentencePiece model with byte fallback.

        The model ranks its pieces; by Zipf's law a piece's probability is the
        inverse of its rank. ``smoothing`` is the power to which it is raised: 0
        draws all segmentations alike, a large one nearly always the likeliest.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        spelled, bytes_ids, usable = [], np.full(256, -1, np.int32), {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                own = bytes([int(piece[3:5], 16)])
                bytes_ids[own[0]] = i
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                own = b""
            else:
                own = piece.replace("▁", " ").encode()
                if b" " not in own.lstrip(b" ") and b"\n" not in own:
                    usable.setdefault(own, i)
            spelled.append(own)
        if (bytes_ids < 0).any():
            raise ValueError(f"{path} has no piece for every byte, so not every text could be decoded")
        words = Words(pa.array([p.decode() for p in usable], pa.large_string()), exact_case=True)
        hashes, ids = words.span_hash(words.offsets[:-1], words.offsets[1:]), np.array(list(usable.values()), np.int32)
        order = np.argsort(hashes)
        rank = np.argsort(np.argsort([-model.get_score(int(i)) for i in ids], kind="stable"))
        return Vocabulary(spelled, hashes[order], ids[order], (1.0 / (rank + 2.0) ** smoothing)[order], sorted(set(map(len, usable))), bytes_ids)

    def index(self) -> np.ndarray:
        """Where the hashes with each leading 20 bits begin in the lookup."""
        return np.searchsorted(self.hashes >> np.uint64(44), np.arange((1 << 20) + 1)).astype(np.int32)

    def find(self, hashes: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are pieces, and their places in the lookup."""
        lead = (hashes >> np.uint64(44)).astype(np.int32)
        at = np.flatnonzero(index[lead] < index[lead + 1])
        place, last, hashes = index[lead[at]], index[lead[at] + 1] - 1, hashes[at]
        while len(more := np.flatnonzero((self.hashes[place] != hashes) & (place < last))):
            place[more] += 1
        hit = self.hashes[place] == hashes
        return at[hit], place[hit]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode()


def _unspanned(words: Words, begin: np.ndarray, size: np.ndarray, vocabulary: Vocabulary, index: np.ndarray) -> np.ndarray:
    """Places inside the given stretches that no piece spans, so that every spelling has a cut there."""
    first = np.repeat(begin, size)
    stop = first + np.arange(len(first)) - np.repeat(np.cumsum(size) - size, size) + 1
    spans = np.zeros(len(words.data) + 1, np.int32)
    for length in vocabulary.lengths:
        if length > 1:
            fits = stop[stop - length >= first]
            hit, _ = vocabulary.find(words.span_hash(fits - length, fits), index)
            spans[fits[hit] - length + 1] += 1
            spans[fits[hit]] -= 1
    return stop[(np.cumsum(spans)[stop] == 0)]


def _units(words: Words, vocabulary: Vocabulary, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches that pieces don't cross: words with the spaces before them, and line breaks."""
    data, n = words.data, len(words.data)
    cut = np.zeros(n + 1, bool)
    space = data == _SPACE
    cut[:-1] = (space & ~np.append(False, space)[:n]) | (data == _BREAK)
    cut[1:] |= np.append(data == _BREAK, False)[:n]
    cut[words.offsets] = True
    begin = np.flatnonzero(cut[:-1])
    size = np.diff(np.append(begin, n))
    long = size > LONG_WORD
    if long.any():
        cut[_unspanned(words, begin[long], size[long], vocabulary, index)] = True
        begin = np.flatnonzero(cut[:-1])
    return begin, np.append(begin[1:], n)


def segment(words: Words, keys: np.ndarray, vocabulary: Vocabulary, seed: int, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and how many each text has."""
    begin, end = _units(words, vocabulary, index)
    if not len(begin):
        return np.zeros(0, np.int32), np.zeros(len(keys), np.int64)
    _, one, which = np.unique(words.span_hash(begin, end), return_index=True, return_inverse=True)
    order = np.argsort(begin[one] - end[one], kind="stable")  # longest first
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    which, first, size = rank[which], begin[one][order], (end - begin)[one][order]

    # Lattice: weight and id of the piece of each length that ends at each byte of each distinct word.
    # Cells lie step by step, so those of one step are the words still running, in their order.
    running = np.searchsorted(-size, -np.arange(int(size[0])))
    base = np.cumsum(running) - running
    total = int(running.sum())
    step = np.repeat(np.arange(len(running)), running)
    stop = first[np.arange(total) - base[step]] + step + 1
    found = []
    for length in vocabulary.lengths:
        if length <= len(base):
            skip = int(base[length - 1])
            hit, place = vocabulary.find(words.span_hash(stop[skip:] - length, stop[skip:]), index)
            if len(hit):
                found.append((length, skip + hit, place))
    # Only slices that hold a long piece need room for it.
    width = max((length for length, _, _ in found), default=1)
    weight, ids = np.zeros((total, width), np.float32), np.zeros((total, width), np.int32)
    for length, hit, place in found:
        weight[hit, length - 1] = vocabulary.weights[place]
        ids[hit, length - 1] = vocabulary.ids[place]
    alone = np.flatnonzero(weight[:, 0] == 0)
    weight[alone, 0], ids[alone, 0] = BYTE_WEIGHT, vocabulary.bytes_ids[words.data[stop[alone] - 1]]

    # Filtering: ``before`` holds the sums at the last bytes, relative to the latest one.
    before = np.zeros((width, len(size)))
    before[0] = 1.0
    for here, count in zip(base.tolist(), running.tolist(), strict=True):
        cells, before = weight[here : here + count], before[:, :count]
        sums = cells.T * before
        for length in range(1, width):
            sums[length] += sums[length - 1]
        scale = 1.0 / sums[-1]
        cells[:] = (sums * scale).T
        before = np.concatenate([np.ones((1, count)), before[:-1] * scale])

    # Sampling, from the end of each word to its beginning.
    text = np.searchsorted(words.offsets, begin, "right") - 1
    salt = mix(keys.astype(np.int64).view(np.uint64) + np.uint64(seed))[text] - words.offsets[text].astype(np.uint64)
    out = np.full(len(words.data), -1, np.int32)
    left = end - begin
    live = np.arange(len(begin))
    while len(live):
        place = base[left[live] - 1] + which[live]
        stop = begin[live] + left[live]
        draw = ((mix(salt[live] + stop.astype(np.uint64)) >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24)
        length = (weight[place] < draw[:, None]).sum(1)
        out[stop - 1] = ids[place, length]
        left[live] -= length + 1
        live = live[left[live] > 0]
    at = np.flatnonzero(out >= 0)
    return out[at], np.diff(np.searchsorted(at, words.offsets))


def encode(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", seed: int = 0, decoded: bool = False) -> DataFrame:
    """The key, piece_ids and n_pieces of every row; equal keys and texts give equal pieces.

    A null text has null pieces and an empty one none; both count 0. A null key
    is taken as 0. With ``decoded`` each row's pieces are decoded again, and
    ``lossless`` tells whether that gave the very text (null for a null text).
    """
    checked = ", lossless boolean" if decoded else ""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = vocabulary.index()
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                keys = part.column("key").fill_null(0).to_numpy(zero_copy_only=False)
                ids, count = segment(Words(part.column("text"), exact_case=True), keys, vocabulary, seed, index)
                missing = part.column("text").is_null()
                bounds = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(bounds, pa.array(ids), mask=missing) if missing.true_count else pa.ListArray.from_arrays(bounds, pa.array(ids))
                columns = {key: part.column("key"), "piece_ids": lists, "n_pieces": pa.array(count.astype(np.int64))}
                if decoded:
                    same = [None if text is None else vocabulary.decode(own.tolist()) == text for text, own in zip(
                        part.column("text").to_pylist(), np.split(ids, np.cumsum(count)[:-1]), strict=True)]
                    columns["lossless"] = pa.array(same, pa.bool_())
                yield pa.RecordBatch.from_pydict(columns)

    return per_batch(docs.select(F.col(key).cast("long").alias("key"), "text"), task, f"`{key}` long, piece_ids array<int>, n_pieces long{checked}")


def decode(encoded: DataFrame, vocabulary: Vocabulary, key: str = "doc_id") -> DataFrame:
    """The key and text of every encoded row; null pieces give a null text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else vocabulary.decode(ids) for ids in (x.as_py() for x in batch.column("piece_ids"))]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(texts, pa.string())], [key, "text"])

    return per_batch(encoded.select(key, "piece_ids"), task, f"`{key}` long, text string")
