"""Find credentials in texts: fixed patterns, and formats learned from examples.

Three patterns find assigned values, access keys and hexadecimal keys. From the
credentials they find, one probabilistic automaton for each kind learns its
format. Every other run of key characters is then scored by the automata and by a
model of ordinary runs, learned from the rest of the texts; one that an automaton
finds far likelier is a ``format`` span. Spans count code points; their end is
exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.automata import Automaton

KINDS = ("assign", "access", "hex", "format")
#: The pattern of each kind, the group that is the credential, and its least length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
#: Runs that are long enough for the hex pattern; shorter ones need not be found at all.
_LONG_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Each key character's number, from 1; all other bytes are 0.
_NUMBERS = np.zeros(256, np.int64)
_KEY_CHARS = [byte for byte in range(128) if re.match(r"[A-Za-z0-9+/_.=-]", chr(byte))]
_NUMBERS[_KEY_CHARS] = np.arange(1, len(_KEY_CHARS) + 1)
_SIZE = len(_KEY_CHARS) + 1
Span = tuple[int, int, int]  # start, number of the kind, end


def pattern_spans(text: str) -> list[tuple[Span, str]]:
    """Spans of the fixed patterns with their credentials, by start and kind."""
    found = []
    for number, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind == "assign" and "=" not in text and ":" not in text:
            continue
        for match in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(match[group]) >= least:
                found.append(((match.start(), number, match.end()), match[group]))
    return sorted(found)


def ordinary_pairs(text: str, spans: list[Span]) -> np.ndarray:
    """How often each pair of neighbouring characters occurs outside of ``spans``.

    Pairs are numbered by both characters; all but key characters are one.
    """
    rest, done = [], 0
    for start, _, end in spans:
        if start > done:
            rest.append(text[done:start])
        done = max(done, end)
    rest.append(text[done:])
    codes = _NUMBERS[np.frombuffer(f" {' '.join(rest)} ".encode("ascii", "replace"), np.uint8)]
    return np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE * _SIZE)


class OrdinaryRuns:
    """How likely each key character follows the one before it in ordinary runs that go on."""

    def __init__(self, pairs: np.ndarray | None = None):
        pairs = np.zeros(_SIZE * _SIZE) if pairs is None else pairs
        inner = pairs.reshape(_SIZE, _SIZE)[:, 1:]
        single = (inner.sum(0) + 1) / (inner.sum() + _SIZE - 1)
        self.logs = np.log((inner + single) / (inner.sum(1, keepdims=True) + 1))

    def score(self, string: str) -> float:
        """Natural log-likelihood of a run of key characters, given its length."""
        codes = _NUMBERS[np.frombuffer(f" {string}".encode(), np.uint8)]
        return float(self.logs[codes[:-1], codes[1:] - 1].sum())


class Formats:
    """An automaton for each kind of credential, and the ordinary runs to compare with.

    A run fits if an automaton finds it ``odds`` times likelier than ordinary runs do:
    texts hold far more of those than credentials.
    """

    def __init__(
        self, examples: dict[str, list[str]], pairs: np.ndarray | None = None, odds: float = 1e6
    ):
        # A single example shows no format.
        self.known = [Automaton(sorted(examples[k])) for k in sorted(examples) if len(examples[k]) > 1]
        self.ordinary, self.least = OrdinaryRuns(pairs), math.log(odds)

    def ratio(self, string: str) -> float:
        """Natural logarithm of the best automaton's likelihood over that of ordinary runs."""
        best = max((a.score(string) for a in self.known), default=-math.inf)
        return best * len(string) - self.ordinary.score(string)

    def fits(self, string: str) -> bool:
        return self.ratio(string) >= self.least


def all_spans(text: str, formats: Formats) -> tuple[list[Span], list[Span]]:
    """The fixed patterns' spans, and all spans with the learned formats' added."""
    base = [span for span, _ in pattern_spans(text)]
    starts = [start for start, _, _ in base]
    furthest = list(accumulate((end for _, _, end in base), max))
    added = []
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        earlier = bisect_left(starts, end)
        if (not earlier or furthest[earlier - 1] <= start) and formats.fits(match[0]):
            added.append((start, 3, end))
    return base, sorted(base + added)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def learn_formats(documents: DataFrame, per_kind: int = 400) -> Formats:
    """Learn from ``per_kind`` of the distinct credentials of each kind that the patterns find.

    All texts are searched; the credentials with the smallest hashes are the sample.
    What the patterns leave of all texts shows ordinary runs.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kinds: list[str], values: list[str], counts: list[int]) -> pa.RecordBatch:
            arrays = [pa.array(kinds, pa.string()), pa.array(values, pa.string())]
            arrays.append(pa.array(counts, pa.int64()))
            return pa.RecordBatch.from_arrays(arrays, ["kind", "value", "n"])

        pairs = np.zeros(_SIZE * _SIZE, np.int64)
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                own = pattern_spans(text)
                found.update((KINDS[kind], value) for (_, kind, _), value in own)
                pairs += ordinary_pairs(text, [span for span, _ in own])
            kinds, values = zip(*found, strict=True) if found else ((), ())
            yield rows(kinds, values, [1] * len(found))
        seen = np.flatnonzero(pairs)
        yield rows(["pair"] * len(seen), list(map(str, seen)), pairs[seen])

    texts = documents.select("text").filter("text is not null")
    found = texts.mapInArrow(extract, "kind string, value string, n long")
    # Only the sample leaves the tasks; no table of credentials is written.
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    drawn = found.groupBy("kind", "value").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order))
    examples, pairs = {kind: [] for kind in PATTERNS}, np.zeros(_SIZE * _SIZE)
    for kind, value, n, rank in drawn.filter(F.col("rank") <= max(per_kind, len(pairs))).collect():
        if kind == "pair":
            pairs[int(value)] = n
        elif rank <= per_kind:
            examples[kind].append(value)
    return Formats(examples, pairs)


def scan(documents: DataFrame, formats: Formats) -> DataFrame:
    """Credentials in every whole text: one row for each row of (doc_id, text).

    Null texts are empty and have none. ``base_sha256`` digests the fixed
    patterns' spans, ``spans`` lists all.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                base, spans = all_spans(text or "", formats)
                kinds = [kind for _, kind, _ in base]
                digest = hashlib.sha256(written(base).encode()).hexdigest()
                rows.append((*map(kinds.count, range(3)), digest, written(spans)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds)],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    schema = (
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)
