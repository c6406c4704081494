"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton finds all notice phrases in a single pass over a
text's words. Identifier tags may hold an expression such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``, which a
shunting-yard parser reads and evaluates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import per_batch
from .words import slices

#: Phrases whose places are counted, and their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices that only add a label.
MORE_PHRASES = {
    "gnu general public license version 2": "gpl-2", "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc0 1 0": "cc0",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: How much each kind of licence restricts reuse; others count as 0.5.
RESTRICTION = {
    "mit": 0.1, "apache": 0.1, "bsd": 0.1, "isc": 0.1, "cc0": 0.0, "unlicense": 0.0, "mpl": 0.4, "epl": 0.4, "lgpl": 0.4,
    "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8, "cc-by-nd": 0.8, "cc-by-nc": 0.9, "all-rights-reserved": 1.0, "cc-by": 0.2,
}
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: An expression ends with its line, or where the next tag begins.
_EXPRESSION = re.compile(r"SPDX-License-Identifier[\s:]+((?:(?!SPDX-License-Identifier)[^\r\n])+)", re.IGNORECASE)
_PART = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDING = {"or": 1, "and": 2, "with": 3}


def restriction(label: str) -> float:
    """From the longest known name that begins the label."""
    return next((RESTRICTION[k] for k in sorted(RESTRICTION, key=len, reverse=True) if label.startswith(k)), 0.5)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Licences named in an expression and how much it restricts; None if it is malformed.

    A choice (or) is as free as its freest side, a sum (and) as strict as its
    strictest, and an exception (with) halves what the licence restricts. What
    follows a complete expression on the line, such as a comment end, is ignored.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def settle() -> None:
        sign, right, left = waiting.pop(), values.pop(), values.pop()
        if sign == "with":
            values.append((left[0], left[1] / 2))
        else:
            fewer, more = sorted((left[0], right[0]), key=len)
            more |= fewer
            values.append((more, (min if sign == "or" else max)(left[1], right[1])))

    wants_value = True
    for part in _PART.finditer(expression):
        name = part[0].lower()
        if name == "(" and wants_value:
            waiting.append(name)
        elif name == ")" and not wants_value and "(" in waiting:
            while waiting[-1] != "(":
                settle()
            waiting.pop()
        elif name in _BINDING and not wants_value:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[name]:
                settle()
            waiting.append(name)
            wants_value = True
        elif name not in _BINDING and name not in "()" and wants_value:
            values.append(({name}, restriction(name)))
            wants_value = False
        else:
            break
    if wants_value or "(" in waiting:
        return None
    while waiting:
        settle()
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *MORE_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score, expressions."""
    words = _WORD.findall((text or "").encode().translate(_LOWER))
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, places, strict, expressions = set(), set(), [], 0.0, []
    number, seen, tagged = 0, 0, False
    for end, phrase in automaton.iter(line):
        if phrase == TAG:
            tagged = True
        elif phrase in BASE_PHRASES:
            begin = end - len(phrase) - 1
            number += line.count(" ", seen, begin) if begin >= seen else -line.count(" ", begin, seen)
            seen = begin
            places.append(number)
            base.add(BASE_PHRASES[phrase])
        else:
            labels.add(MORE_PHRASES[phrase])
    labels |= base
    strict = max(map(restriction, labels), default=0.0)
    if tagged:
        for expression in _EXPRESSION.findall(text):
            if (read := evaluate(expression)) is not None:
                expressions.append(expression.strip())
                labels |= read[0]
                strict = max(strict, read[1])
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), strict, expressions


COLUMNS = {
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "expressions": pa.list_(pa.string()),
}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Notices and expressions of every document; ``score`` is how strictly the strictest of them limits reuse.

    Null and empty texts have no words, no labels (an empty string) and score 0.
    Malformed expressions are left out. Repeated rows give repeated results.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            for part in slices(batch):
                rows = [scan_text(text.as_py(), automaton) for text in part.column("text")]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, COLUMNS.values(), strict=True))], ["doc_id", *COLUMNS],
                )

    return per_batch(
        docs.select(F.col("doc_id").cast("long"), "text"), task,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, expressions array<string>",
    )
