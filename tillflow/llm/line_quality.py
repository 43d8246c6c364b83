"""Quality rules in two steps: clean each line, then judge what is left of the document.

A line fails if it has many signs, is shouted, looks like navigation, or is
boilerplate. Failing lines are removed; a document that loses too much of its
text with them is rejected. Document-wide counts come
first: texts that are very short or repeat themselves are rejected outright.
Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SIGNS = r"[^#*$%&|<>]+"
#: Phrases of notices, in lower case; none of them is at home in ordinary text.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "cookie settings",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "sign up for",
    "sign up now",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
#: What stands between the links of a navigation line.
SEPARATORS = "[|>»·•]+"
#: Everything but separators and signs that prose and program code have few of.
UNMARKED = r"[^|>»·•#*$%&<^~\\!?]+"
#: Shorter lines may be headings in capitals.
LEAST_SHOUTED = 20


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def repeated_words(found: Column, window: int = 5) -> Column:
    """Words inside runs of ``window`` words that occur twice or more in the text."""

    def run_hashes(found: Column) -> Column:
        each = lambda i: F.xxhash64(*(F.get(found, i + F.lit(k)) for k in range(window)))
        return F.transform(F.sequence(F.lit(0), F.size(found) - window), each)

    def covered(places: Column) -> Column:
        # Runs that overlap share words: each adds only what lies before the next one.
        own = F.transform(
            places,
            lambda place, i: F.least(
                F.lit(window), F.coalesce(F.get(places, i + 1) - place, F.lit(window))
            ),
        )
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def is_shared(runs: Column, run: Column, i: Column) -> Column:
        before, after = (F.get(runs, k)["run"] == run["run"] for k in (i - 1, i + 1))
        return F.coalesce(before | after, F.lit(False))

    def repeats(runs: Column) -> Column:
        kept = F.filter(runs, lambda run, i: is_shared(runs, run, i))
        return F.sort_array(F.transform(kept, lambda run: run["place"]))

    def count(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda run, i: F.struct(run.alias("run"), i.alias("place")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bind(bind(F.sort_array(runs), repeats), covered)
        )

    hashed = F.transform(found, lambda word: F.xxhash64(word))
    return F.when(F.size(found) <= window, 0).otherwise(bind(bind(hashed, run_hashes), count))


def line_fails(line: Column) -> Column:
    """Whether a line breaks a rule.

    Punctuation: over a tenth of it is signs. Navigation: a separator to every 30
    characters. Shouted: no letter is lower-case. Boilerplate: a short line with a known
    phrase.
    """
    size = F.length(line)

    def marked(marks: Column) -> Column:
        signs = F.length(F.regexp_replace(marks, SEPARATORS, ""))
        links = F.length(marks) - signs
        return (signs * 10 > size) | ((links > 1) & (links * 30 > size))

    boilerplate = F.lit(False)
    for phrase in BOILERPLATE:
        boilerplate = boilerplate | F.contains(F.lower(line), F.lit(phrase))
    shouted = (size >= LEAST_SHOUTED) & (line == F.upper(line)) & (line != F.lower(line))
    return bind(F.regexp_replace(line, UNMARKED, ""), marked) | shouted | ((size <= 200) & boilerplate)


def clean(documents: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Clean every whole text (doc_id, text) line by line and decide whether to keep it.

    Returns for each row: word count (``n_words``), code points in words
    (``word_chars``), signs (``n_symbols``), lines equal to an earlier one
    (``n_dup_lines``), words in repeated runs (``n_repeat_words``); ``base_failed``
    for under ten words or over a fifth of them repeated; ``kept``, false if that
    failed or the removed lines hold over ``most_lost`` of the characters; and the
    cleaned text. A null text has no word, so it is not kept.
    """
    text, found = F.coalesce("text", F.lit("")), F.col("found")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    n_lines, n_distinct = F.size("lines"), F.size(F.array_distinct("lines"))
    total = lambda column: F.aggregate(column, F.lit(0), lambda sum_, x: sum_ + F.length(x))
    counted = documents.select("doc_id", "text", words(text).alias("found"), lines.alias("lines"))
    judged = counted.select(
        "doc_id",
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SIGNS, "")).cast("long").alias("n_symbols"),
        (n_lines - n_distinct).cast("long").alias("n_dup_lines"),
        repeated_words(found).cast("long").alias("n_repeat_words"),
        total(F.col("lines")).alias("chars"),
        F.filter("lines", lambda line: ~line_fails(line)).alias("good"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    enough = total(F.col("good")) >= (1 - most_lost) * F.col("chars")
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & enough).alias("kept"),
        F.array_join("good", "\n").alias("text"),
    )
