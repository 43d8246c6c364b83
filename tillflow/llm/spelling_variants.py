"""Group words of a corpus that are spelled almost alike.

Two words are near if one inserted, deleted or replaced letter turns one into the other.

1. Words are counted within each task first.
2. Every beginning of a word is a node of a trie, every ending one of a trie of the
   reversed words. A node's number follows from its letters, so all tasks number both
   tries alike and none has to hold them.
3. A word is entered under pairs of integers, the node before a place and the node after
   it: once with the letter at that place skipped, once with nothing skipped.
4. Entries with equal pairs are joined. Two skipped letters give a replacement; a skipped
   letter and none give an insertion. No near pair is missed, and the letters of both
   words confirm each one.

A word's form is its most frequent near word, if that is far more frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.hashed_words import mix
from tillflow.llm.storage import stored

#: For each Latin-1 character its letter, A to Z in lower case, or a space.
_LETTERS = bytes(
    code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 0xC0 else 32
    for code in range(256)
)
_BASE = 0x9E3779B97F4A7C15


def word_counts(documents: DataFrame, least_letters: int, most_held: int = 150_000) -> DataFrame:
    """How often each word of at least ``least_letters`` letters occurs in all texts.

    A word is a longest run of the letters A to Z, in either case, and U+00C0 to U+00FF.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()
        for text in (text for batch in batches for text in batch["text"]):
            chars = (text.as_py() or "").encode("latin-1", "replace")
            totals.update(chars.translate(_LETTERS).split())
            if len(totals) > most_held:
                yield rows(totals)
                totals.clear()
        yield rows(totals)

    def rows(totals: Counter[bytes]) -> pa.RecordBatch:
        found = {word: n for word, n in totals.items() if len(word) >= least_letters}
        texts = pa.array([word.decode("latin-1") for word in found], pa.string())
        return pa.RecordBatch.from_arrays([texts, pa.array(found.values(), pa.int64())], ["word", "n"])

    each = documents.select("text").mapInArrow(counted, "word string, n long")
    return each.groupBy("word").agg(F.sum("n").alias("n"))


def node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every place of each word (id, word) the numbers of the nodes around it."""
    for batch in batches:
        words = batch["word"].to_pylist()
        if not words:
            continue
        size = np.array([len(word) for word in words])
        stop = np.cumsum(size)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        powers, inverse = (
            np.cumprod(np.append(np.uint64(1), np.full(len(letters), base, np.uint64)))
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )
        sums = np.append(np.uint64(0), np.cumsum(letters * powers[:-1]))
        for skipped in (True, False):
            places = size + (not skipped)
            word = np.repeat(np.arange(len(words)), places)
            start = (stop - size)[word]
            at = np.arange(len(word)) - np.repeat(np.cumsum(places) - places, places) + start
            before = (sums[at] - sums[start]) * inverse[start]
            after = (sums[stop[word]] - sums[at + skipped]) * inverse[at + skipped]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(word)),
                    pa.array(np.full(len(word), skipped)),
                    pa.array(mix(before).view(np.int64)),
                    pa.array(mix(after).view(np.int64)),
                ],
                ["id", "skipped", "before", "after"],
            )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of near words, in both orders, of distinct words (id, word, n)."""
    entries = words.select("id", "word").mapInArrow(
        node_pairs, "id long, skipped boolean, before long, after long"
    )
    entries = stored(entries, "word-entries")
    nodes = ["before", "after"]
    skipped = entries.filter("skipped").select("id", *nodes)
    others = entries.select(F.col("id").alias("other"), F.col("skipped").alias("replaced"), *nodes)
    pairs = skipped.join(others, nodes).filter("id < other OR (id > other AND NOT replaced)")
    pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    one, two = (words.select(*(F.col(c).alias(f"{c}_{k}") for c in words.columns)) for k in "ab")
    found = pairs.join(one, F.col("a") == F.col("id_a")).join(two, F.col("b") == F.col("id_b"))
    found = found.filter(F.levenshtein("word_a", "word_b", 1) == 1)
    sides = [F.struct(F.col(f"word_{k}").alias("word"), F.col(f"n_{k}").alias("n")) for k in "ab"]
    both = F.array(*(F.struct(x.alias("a"), y.alias("b")) for x, y in (sides, sides[::-1])))
    return found.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """Where each chain of forms (word, form) ends; every round doubles the steps taken."""
    while True:
        onward = forms.select(F.col("word").alias("form"), F.col("form").alias("further"))
        forms = stored(forms.join(onward, "form", "left"), "forms")
        if forms.filter("further IS NOT NULL").isEmpty():
            return forms.select("word", F.col("form").alias("root"))
        forms = forms.select("word", F.coalesce("further", "form").alias("form"))


def spelling_variants(
    documents: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5
) -> DataFrame:
    """Near words and forms of all words of (text) that are long and frequent enough.

    Returns a row for each word: ``word``, its ``form`` (the near word with the most
    occurrences, of equals the first in code-point order, if it has at least ``times``
    as many), the ``root`` that forms lead to in the end (the word itself if it has
    none), and ``n``, ``n_near`` and ``form_n``: its occurrences, its near words and its
    form's occurrences. Null and empty texts have no words.
    """
    words = word_counts(documents, least_letters).filter(F.col("n") >= least_count)
    words = stored(words.withColumn("id", F.monotonically_increasing_id()), "words")
    near = near_words(words).groupBy("a.word", "a.n").agg(
        F.count("b").alias("n_near"), F.min(F.struct(-F.col("b.n"), F.col("b.word").alias("form"))).alias("best")
    )
    near = near.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n"))
    accepted = F.col("form_n") >= times * F.col("n")
    near = near.select(
        "word", "n_near", *(F.when(accepted, F.col(c)).alias(c) for c in ("form", "form_n"))
    )
    near = stored(near, "near-words")
    roots = last_forms(near.filter("form IS NOT NULL").select("word", "form"))
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n",
    )
