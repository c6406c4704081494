"""Corpus jobs against plain versions on small tables with odd rows, all made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from offerkit.llm import decontamination, language_id, license_scan, line_dedup, near_dedup, pieces, quality_model, quality_rules, sharding, toxicity
from offerkit.llm.chain import Chain
from offerkit.llm.queries import load_vocabulary

WORDS = "river stone light paper garden window market winter silver bridge quiet morning letter music travel simple water forest number island".split()
SCHEMA = "doc_id long, text string, lang string, n int, key string, root string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(n))


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    base = sentence(rng, 120)
    near = base.split()
    near[50] = "changed"
    lines = [sentence(rng, 12) for _ in range(4)]
    edited = lines[0].split()
    edited[4] = "other"
    return [
        base, None, "", " \n\t ", " ".join(near), base, base.upper(), "one two", "one two", "\n".join(lines), "\n".join([" ".join(edited), *lines[2:], "short line"]),
        "é漢字🙂 ▁x▁  y\r\nz", sentence(rng, 30_000), lines[1] + " extra", "a b c d e f g " * 40, "under the MIT License, under the MIT license", base + " " + lines[0],
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i + 1, t, "en" if i % 3 else None, i, "k", None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates(docs, nothing):
    sets = {i + 1: shingles(t) for i, t in enumerate(odd_texts())}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_recall_of_pairs_near_the_threshold(spark):
    """At least nine in ten pairs that are just similar enough are found, and no pair that falls just short."""
    rng, rows, similar = random.Random(11), [], {}
    for pair in range(400):
        words = sentence(rng, rng.randrange(230, 300)).split()
        copy = list(words)
        for at in range(20, 200, 45):
            copy[at + rng.randrange(30)] = "changed"
        texts = " ".join(words), " ".join(copy)
        a, b = map(shingles, texts)
        similar[2 * pair] = 100 * len(a & b) >= 85 * len(a | b)
        rows += [(2 * pair, texts[0]), (2 * pair + 1, texts[1])]
    assert 100 < sum(similar.values()) < 300
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    linked = {first for first in similar if got[first + 1] == first}
    assert all(similar[first] for first in linked)
    assert len(linked) >= 0.9 * sum(similar.values())


def test_large_groups_are_compared_in_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE", 3)
    monkeypatch.setattr(near_dedup, "DEPTH", 2)
    rng, base = random.Random(5), sentence(random.Random(5), 300).split()
    texts = []
    for _ in range(25):
        copy = list(base)
        copy[rng.randrange(300)] = "changed"
        texts.append(" ".join(copy))
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_members_of_large_groups_are_linked_whatever_block_they_are_in(spark):
    # Ids are linked if they are neighbours: a chain, which shared members alone can't connect, and groups of copies.
    handed = []

    def compare(parts):
        handed.append(parts.count())
        both = parts.join(parts.withColumnRenamed("id", "other"), ["group", "part"])
        return both.where("id < other AND (other - id = 1 OR id >= 1000 AND id % 3 = other % 3)").selectExpr("id AS a", "other AS b")

    def roots(groups):
        links = near_dedup.links_within(spark.createDataFrame(groups, "group long, id long, blocks long"), compare)
        return {r.id: r.root for r in near_dedup.components(links).collect()}

    assert roots([(1, i, 5) for i in range(60)] + [(2, 100, 1), (2, 101, 1)]) == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}
    handed.clear()
    assert set(roots([(3, i, 20) for i in range(1002, 1602, 3)]).values()) == {1002}
    assert len(handed) == 1 and handed[0] <= 200 + 20 * near_dedup.HUBS


def test_repeated_lines(docs, nothing):
    seen, want = [], {}
    for i, text in enumerate(odd_texts()):
        kept = []
        for line in (text or "").split("\n"):
            words = line.strip(" \t\r").split(" ")
            near = [w for w in seen if len(words) >= 10 and len(w) >= 10 and abs(len(w) - len(words)) < 2 and one_edit(w, words)]
            if len(words) < 6 or (words not in seen and not near):
                kept.append(line)
            if len(words) >= 6:
                seen.append(words)
        want[i + 1] = None if text is None else "\n".join(kept)
    out = line_dedup.dedup_lines(docs)
    assert out.columns == [*docs.columns, "lines_removed"]
    assert {r.doc_id: r.text for r in out.collect()} == want
    assert line_dedup.dedup_lines(nothing).count() == 0


def test_copies_leave_no_short_lines(spark):
    rng = random.Random(11)
    text = "\n".join(["Title", sentence(rng, 12), "", "Yes.", "No.", sentence(rng, 9), "The end"])
    texts = [text, text, "Yes.\n" + sentence(rng, 8) + "\nThe end", "Title"]
    got = line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {0: text, 1: "", 2: texts[2], 3: "Title"}


def test_repeated_lines_without_spaces(spark):
    first, other = "河边的石头在清晨的光线里显得格外安静而明亮", "图书馆的窗户朝着冬天的花园"
    texts = [first, f"{first}\n{other}", first.replace("清", "早"), "安静", "安静"]
    got = line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {0: first, 1: other, 2: "", 3: "安静", 4: "安静"}


def one_edit(a: list[str], b: list[str]) -> bool:
    """Equal but for one word replaced, added or left out."""
    short, long = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return short[k + (len(short) == len(long)) :] == long[k + 1 :]


def test_benchmark_passages(spark, docs, nothing):
    texts = odd_texts()
    items = [("1", " ".join(texts[0].split()[20:35])), ("2", "one two"), ("3", None), (None, "c d e"), ("4", "..."), ("10", "b c d e f g a b c d e")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = {}
    for i, text in enumerate(texts):
        doc, hit, found = words(text), set(), set()
        for name, item in items:
            own = words(item)
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(doc) - size + 1):
                if tuple(doc[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= {name} - {None}
        want[i + 1] = (len(doc), hit, sorted(found))
    got = decontamination.find_overlaps(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, {k for s in r.spans for k in range(s.first, s.last + 1)}, sorted(r["items"])) for r in got} == want
    clean = {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert clean == {i for i, (_, hit, _) in want.items() if not hit}
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(nothing, benchmark).count() == 0


def test_benchmark_passages_of_repeated_words(spark):
    """A word repeated on both sides costs a row for each place, not for each pair of places."""
    rows = [(1, "same " * 60_000, "a"), (1, "same " * 60_000, "b"), (None, "same " * 12, "c"), (2, "same " * 9, "d"), (None, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string").selectExpr("*", "1 text_hash", "2 copies")
    benchmark = spark.createDataFrame([("x", "same " * 20_000), ("y", "Same, " * 11), ("x", "same " * 10)], "item_id string, text string")
    got = decontamination.find_overlaps(docs, benchmark).collect()
    want = [(1, 60_000, [(0, 59_999)], ["x", "y"])] * 2 + [(2, 9, [], []), (None, 12, [(0, 11)], ["x", "y"]), (None, 0, [], [])]
    assert sorted(((r.doc_id, r.n_words, [tuple(s) for s in r.spans], sorted(r["items"])) for r in got), key=str) == sorted(want, key=str)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r["items"] for r in clean.collect()} == {"d", "e"}


def test_pieces_round_trip(docs, nothing):
    vocabulary = load_vocabulary()
    encoded = pieces.encode(docs, vocabulary).cache()
    assert {r.doc_id: r.text for r in pieces.decode(encoded, vocabulary).collect()} == {i + 1: t for i, t in enumerate(odd_texts())}
    again = pieces.encode(docs.repartition(7), vocabulary, decoded=True)
    assert {r.doc_id: r.lossless for r in again.collect()} == {i + 1: None if t is None else True for i, t in enumerate(odd_texts())}
    assert {r.doc_id: r.piece_ids for r in again.collect()} == {r.doc_id: r.piece_ids for r in encoded.collect()}
    assert pieces.encode(nothing, vocabulary).count() == 0


def test_pieces_are_drawn_in_proportion():
    vocabulary, n = load_vocabulary(), 20_000
    from offerkit.llm.words import Words

    ids, count = pieces.segment(Words(pa.array(["tests"] * n, pa.large_string()), exact_case=True), np.arange(n), vocabulary, 0, vocabulary.index())
    seen = Counter(tuple(vocabulary.spelled[i] for i in x) for x in np.split(ids, np.cumsum(count)[:-1]))
    weight = {vocabulary.spelled[i]: w for i, w in zip(vocabulary.ids, vocabulary.weights, strict=True)}

    def spellings(rest: bytes):
        if not rest:
            yield (), 1.0
        for k in range(1, len(rest) + 1):
            if rest[:k] in weight:
                yield from (((rest[:k], *more), w * weight[rest[:k]]) for more, w in spellings(rest[k:]))

    every = dict(spellings(b"tests"))
    total = sum(every.values())
    assert all(abs(seen[s] / n - w / total) < 0.01 for s, w in every.items())


def cut_chances(text: bytes, vocabulary: pieces.Vocabulary) -> np.ndarray:
    """Exact chance that a piece begins at each byte, from the sums over all spellings before and after it."""
    weights = {vocabulary.spelled[i]: w for i, w in zip(vocabulary.ids, vocabulary.weights, strict=True)}
    n, longest = len(text), max(vocabulary.lengths)
    before, after = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    before[0] = after[n] = 0.0
    edges = [
        (a, b, np.log(weights.get(text[a:b], pieces.BYTE_WEIGHT)))
        for a in range(n) for b in range(a + 1, min(n, a + longest) + 1) if b == a + 1 or text[a:b] in weights
    ]
    for a, b, w in edges:
        before[b] = np.logaddexp(before[b], before[a] + w)
    for a, b, w in reversed(edges):
        after[a] = np.logaddexp(after[a], after[b] + w)
    return np.exp(before + after - before[n])[:n]


def test_long_words_are_drawn_in_proportion():
    vocabulary = load_vocabulary()
    # Made-up long words without spaces.
    for text in ("internationalization" * 20, "学习中文" * 40 + "é" * 200, "a" * 700):
        words = pieces.Words(pa.array([text] * 600, pa.large_string()), exact_case=True)
        ids, counts = pieces.segment(words, np.arange(600), vocabulary, 1, vocabulary.index())
        assert all(vocabulary.decode(part) == text for part in np.split(ids, np.cumsum(counts)[:-1]))
        sizes = np.array([len(vocabulary.spelled[i]) for i in ids])
        share = np.bincount((np.cumsum(sizes) - sizes) % len(text.encode()), minlength=len(text.encode())) / 600
        # Five standard deviations of a share of 600 draws.
        assert np.abs(share - cut_chances(text.encode(), vocabulary)).max() < 0.103


def test_long_pieces_and_runs_of_spaces_are_drawn():
    vocabulary, n = load_vocabulary(), 2000
    from offerkit.llm.words import Words

    for text in (" implementation", " responsibility", " который", "x\n        return"):
        ids, count = pieces.segment(Words(pa.array([text] * n, pa.large_string()), exact_case=True), np.arange(n), vocabulary, 0, vocabulary.index())
        drawn = {vocabulary.spelled[i] for i in ids}
        assert (b"        " if "return" in text else text.encode()) in drawn
        assert all(vocabulary.decode(x) == text for x in np.split(ids, np.cumsum(count)[:-1]))


def test_shards(docs, nothing):
    rows = sharding.shard_plan(docs, 5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert len(rows) == len(odd_texts()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_plan(nothing).count() == 0


def test_weighted_shards_fill_in_proportion(spark):
    rows = spark.range(40_000).select("id", sharding.choose_shard("id", [1.0, 3.0, 0.0]).alias("shard")).groupBy("shard").count().collect()
    share = {r.shard: r["count"] / 40_000 for r in rows}
    assert set(share) == {0, 1} and abs(share[1] - 0.75) < 0.02


def test_quality_rule_counts(docs, nothing):
    want = {}
    for i, text in enumerate(odd_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        want[i + 1] = (len(words), sum(map(len, words)), len(inside), len(words) < 10 or 100 * len(inside) > 20 * len(words))
    got = quality_rules.quality_rules(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_repeat_words, r.base_failed) for r in got} == want
    assert not any(r.kept and r.base_failed for r in got)
    assert quality_rules.quality_rules(nothing).count() == 0


def test_rare_languages_are_not_judged_by_others(spark):
    rng = random.Random(13)
    greek = str.maketrans("abcdefghiklmnoprstuvwxyz", "αβκδεφγηικλμνοπρστυβωξψζ")
    rows = [(i, sentence(rng, 3000), "en") for i in range(400)]
    rows += [(1000 + i, sentence(rng, 60).translate(greek), "el") for i in range(30)]
    rows += [(2000, sentence(rng, 60).translate(greek).upper(), "xx"), (2001, "#$% " * 7 + " ".join(f"{k}#&|" for k in range(60)), None)]
    got = {r.doc_id: r.kept for r in quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [i for i, kept in got.items() if not kept] == [2001]


def test_licenses(docs, nothing):
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    notice = got[16]
    assert (notice.n_words, notice.n_base, notice.first_word, notice.last_word, notice.base_labels) == (8, 2, 0, 4, "mit")
    assert all(r.n_base == 0 and r.first_word is None and r.labels == "" for i, r in got.items() if i != 16)
    assert license_scan.scan_licenses(nothing).count() == 0


def test_license_expressions():
    assert license_scan.evaluate("MIT OR GPL-2.0-only */") == ({"mit", "gpl-2.0-only"}, 0.1)
    assert license_scan.evaluate("MIT AND (GPL-2.0-only WITH Classpath-exception-2.0 OR AGPL-3.0)") == ({"mit", "gpl-2.0-only", "agpl-3.0"}, 0.35)
    assert license_scan.evaluate("(MIT OR") is None and license_scan.evaluate("") is None


def test_long_license_expressions_are_read_to_their_end():
    names = [f"LicenseRef-part-{k}" for k in range(100)]
    expression = f"({' AND '.join(names)}) AND AGPL-3.0"
    *_, labels, score, expressions = license_scan.scan_text(f"/* SPDX-License-Identifier: {expression}\n*/", license_scan._automaton())
    assert (set(labels.split(",")), score, expressions) == ({*map(str.lower, names), "agpl-3.0"}, 0.8, [expression])
    bundle = f"/* SPDX-License-Identifier: MIT */ {'x=1;' * 200} /* SPDX-License-Identifier: ISC */"
    assert license_scan.scan_text(bundle, license_scan._automaton())[5] == "isc,mit"


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    chain, scores = Chain(rng.normal(size=(2, 2)), 0.4), rng.normal(size=9)
    first = np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], bool)
    states = (np.arange(512)[:, None] >> np.arange(9)) & 1
    weight = states @ scores
    for k in range(9):
        weight = weight + (chain.begin * states[:, k] if first[k] else chain.switch[states[:, k - 1], states[:, k]])
    p = np.exp(weight)
    assert np.allclose(chain.marginals(scores, first), (p[:, None] * states).sum(0) / p.sum())


def test_models_on_held_out_texts(spark, docs, nothing):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        toxic, good = i % 4 == 0, i % 3 > 0
        text = "\n".join(sentence(rng, 15) for _ in range(4))
        if toxic:
            text = text.replace(" ", f" grumblefoul{rng.choice('xyz')} ", 3)
        if not good:
            text = text.upper().replace(" ", "!! ")
        lang = ("en", "el")[i % 2]
        if lang == "el" and good:
            text = text.translate(str.maketrans("aeiorstn", "αειορστν")) if not toxic else text
        rows.append((i, text, lang if good and not toxic else None, int(toxic), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    truth = {r[0]: r for r in rows}
    scored = toxicity.toxicity_scores(table, table).where("held_out").collect()
    assert np.mean([r.predicted == truth[r.doc_id][3] for r in scored]) > 0.9
    scored = quality_model.quality_scores(table, table).where("held_out").collect()
    assert np.mean([r.predicted == truth[r.doc_id][4] for r in scored]) > 0.9
    known = [r for r in language_id.languages(table).where("held_out").collect() if truth[r.doc_id][2]]
    assert np.mean([r.lang_pred == truth[r.doc_id][2] for r in known]) > 0.9
    for scores in (toxicity.toxicity_scores(docs, table), quality_model.quality_scores(docs, table)):
        assert all(0 <= r.score <= 1 for r in scores.collect())
    predicted = {r.doc_id: r.lang_pred for r in language_id.languages(docs).collect()}
    assert predicted[2] == predicted[3] == predicted[4] == "und"
    assert toxicity.toxicity_scores(nothing, table).count() == quality_model.quality_scores(nothing, table).count() == language_id.languages(nothing).count() == 0


def test_slices_without_words(spark):
    """A text that fills a slice of its own, followed by slices in which no text has a word."""
    rng = random.Random(21)
    long = "\n".join(sentence(rng, 40) for _ in range(3500))
    assert len(long) > 1 << 20
    texts = [long, None, "", " \n\t ", long, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "CAST(NULL AS STRING) lang").coalesce(1).cache()
    sample = [(sentence(rng, 30).upper() if k % 2 else sentence(rng, 30), k % 2) for k in range(40)]
    labelled = spark.createDataFrame([(k, t, y, y) for k, (t, y) in enumerate(sample)], "doc_id long, text string, toxic int, quality int")
    benchmark = spark.createDataFrame([("a", long[:400])], "item_id string, text string")
    vocabulary = load_vocabulary()
    jobs = {
        "toxicity": toxicity.drop_toxic(docs, toxicity.fit_toxicity(labelled, labelled)),
        "quality": quality_model.score_quality(docs, quality_model.fit_quality(labelled, labelled)),
        "languages": language_id.languages(docs), "licences": license_scan.scan_licenses(docs), "rules": quality_rules.quality_rules(docs),
        "benchmark": decontamination.find_overlaps(docs, benchmark), "pieces": pieces.encode(docs, vocabulary),
        "copies": near_dedup.near_duplicates(docs), "lines": line_dedup.dedup_lines(docs), "shards": sharding.shard_plan(docs),
    }
    for name, job in jobs.items():
        assert {r.doc_id for r in job.select("doc_id").collect()} >= ({1, 2, 3, 5} if name == "toxicity" else set(range(6))), name
