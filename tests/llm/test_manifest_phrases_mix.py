"""Dataset manifest, collocations and source mix against plain versions, on small made-up tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerkit.llm import collocations, manifest, mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, tree long, size string, pos long"
WORDS = "new york city state Of the and harbour light house é漢 x-1".split()


def odd_rows() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for i in range(120):
        text = "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\r\n"]) for _ in range(rng.randrange(60)))
        rows.append((i, text, rng.choice(["en", "en", "de", None]), rng.choice(["hot"] * 4 + ["b", "", "é", "Z", None]), len(text)))
    rows += [(200, None, None, "b", None), (201, "", "en", None, 0), (202, " \n ", "en", "blank", 3), (203, "new york " * 3000, "en", "hot", 27_000)]
    rows += [rows[5], rows[5]]
    return [(*r, "x", 7, None, 1) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(5).cache()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Top digest, and for each node the ones before and after it on every level."""
    proofs: list[list] = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for k in range(len(nodes)):
            run = k - k % 3
            for one in below[k]:
                proofs[one].append((nodes[run:k], nodes[k + 1 : run + 3]))
        below = [sum(below[k : k + 3], []) for k in runs]
        nodes = [digest("".join(nodes[k : k + 3])) for k in runs]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for i, text, lang, source, n_chars, *_ in rows:
        received = text.replace("\n", "") if text and i % 2 else text
        groups[source].append((i, leaf(i, source, lang, n_chars, text), leaf(i, source, lang, n_chars, received)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([x[1] for x in sorted(groups[s])]) for s in order]
    root, tops = plain_tree([t[0] for t in trees])
    out = []
    for source, (subroot, proofs), top in zip(order, trees, tops, strict=True):
        for (i, own, folded), proof in zip(sorted(groups[source]), proofs, strict=True):
            steps = proof + top
            for before, after in steps:
                folded = digest("".join([*before, folded, *after]))
            out.append((i, own, subroot, root, ["".join([*a, "*", *b]) for a, b in steps], folded))
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(docs, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    received = F.when(F.col("doc_id") % 2 == 1, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = sorted(tuple(r) for r in manifest.manifest(docs, received).collect())
    assert got == plain_manifest(odd_rows())


def test_manifest_of_one_source_one_row_and_none(docs):
    for rows in (docs.where("source = 'hot'"), docs.where("doc_id = 7"), docs.where("source IS NULL")):
        got = rows.transform(manifest.manifest).collect()
        assert len(got) == rows.count() and all(r.folded_root == r.root == r.subroot for r in got)
    assert manifest.manifest(docs.limit(0)).count() == 0


def plain_collocations(rows: list[tuple], least: int, top: int) -> set[tuple]:
    count, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    phrases = {p for p, a in count.items() if len(p) > 2 and a >= least}
    covered = {
        (p[0], *p[a:b]) for p in phrases for a in range(1, len(p)) for b in range(a + 2, len(p) + 1)
        if b - a < len(p) - 1 and count[p] >= count[(p[0], *p[a:b])]
    }
    found = defaultdict(list)
    for p in phrases - covered:
        parts = [(count[p[: k + 1]], count[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
        score, k = min((1000 * count[p] * total[p[0]] // (left * right), k) for k, (left, right) in enumerate(parts))
        found[p[0]].append((-score, -count[p], " ".join(p[1:]).encode(), parts[k]))
    return {
        (lang, rank, text.decode(), -a, *parts, total[lang], -score)
        for lang, every in found.items() for rank, (score, a, text, parts) in enumerate(sorted(every)[:top], 1)
    }


@pytest.mark.parametrize("trie_phrases", [500_000, 9])
def test_collocations_equal_a_plain_count(docs, trie_phrases):
    want = plain_collocations(odd_rows(), 4, 50)
    assert len(want) > 50 and max(len(w[2].split()) for w in want) == 5
    assert {tuple(r) for r in collocations.collocations(docs, 4, 50, trie_phrases).collect()} == want
    assert collocations.collocations(docs.limit(0)).count() == collocations.collocations(docs.limit(2)).count() == 0


def test_large_tries_find_exactly_their_phrases():
    rng = np.random.default_rng(8)
    text = (rng.zipf(1.3, 60_000) % 3000).astype(np.uint64)
    follows = rng.random(len(text)) < 0.95
    every = np.unique(np.stack([text[:-2], text[1:-1], text[2:]], 1), axis=0)
    phrases = every[rng.random(len(every)) < 0.5]
    row = {tuple(p): k for k, p in enumerate(phrases.tolist())}
    want = [row.get(tuple(text[k : k + 3].tolist()), -1) if follows[k : k + 2].all() and k < len(text) - 2 else -1 for k in range(len(text))]
    follows[-1] = False
    assert collocations.Trie(phrases).rows(text, follows).tolist() == want


def test_mix_meets_targets(docs):
    got = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in odd_rows())
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size and len(r.moments) == -(-r.taken // r.size if r.size else 0)
        assert list(r.moments) == sorted(r.moments) and all(0 <= m <= 1 for m in r.moments)
    text_sizes = Counter()
    for _, text, _, source, *_ in odd_rows():
        text_sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sizes == text_sizes and all(r.source_size == sizes[r.source] for r in got)
    # Share by weight; what passes three times a source's size goes to the others.
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        want = {s: 3 * sizes[s] if s in full else left * weight[s] / sum(weight[o] for o in order if o not in full) for s in order}
        over = {s for s in order if want[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    assert full and all(abs(want[s] - target[s]) < 1e-6 and abs(taken[s] - target[s]) <= 0.5 for s in order)
    first = [r.moments[0] for r in got if r.moments]
    assert first == sorted(first) and not any(r.moments for r in got[len(first) :])
    assert sorted(map(tuple, mixing.mix(docs.repartition(3)).drop("moments").collect()), key=str) == sorted((tuple(r)[:-1] for r in got), key=str)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_documents_arrive_as_their_schedule_asks(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"), F.lit("a b c").alias("text"))
    due = defaultdict(list)
    for r in mixing.mix(docs).collect():
        due[r.source] += r.moments
    for k, schedule in enumerate(mixing.SCHEDULES):
        moments = np.sort(due[f"s{k}"])
        grid = np.linspace(0, 1, 2001)
        demand = np.cumsum(np.interp(grid, *zip(*schedule, strict=True)))
        at = np.searchsorted(moments, grid) / len(moments)
        assert np.abs(at - demand / demand[-1]).max() < 0.01
