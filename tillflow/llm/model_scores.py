"""Score texts by a unigram model and by a neural model learned from the corpus.

All training words are counted. The most frequent ones are the neural model's
classes; it trains on every training text: each task refines the same start on its
texts, and the results are averaged by their number of words. A rarer word's
probability is that of the rare class times its share of the rare words. Counts of
frequent words are sent to the tasks that score (their number is bounded); all other
words meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.hashed_words import slices, word_hashes
from tillflow.llm.storage import stored
from tillflow.llm.word_model import Trainer, WordModel

#: The token that ends every text; no word has this hash but by chance.
END = np.uint64(0x5851F42D4C957F2D)
SCORED = (
    "row long, doc_id long, word long, n long, n_tokens long, n_known long, "
    "base_score double, score double"
)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words and end, and each text's first place (and the end)."""
    words, first = word_hashes(texts)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


class Known:
    """Sorted word hashes with a value for each."""

    def __init__(self, words: np.ndarray, values: np.ndarray):
        order = np.argsort(words)
        self.words, self.values = words[order], values[order]

    def find(self, words: np.ndarray) -> np.ndarray:
        """The value of each word, 0 for those that aren't here."""
        if not len(self.words):
            return np.zeros(len(words), self.values.dtype)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.values[at], 0)


def contexts(classes: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The class before each token and the one before that; texts begin after ends."""
    last = np.concatenate([[end], classes[:-1]])
    before = np.concatenate([[end, end], classes[:-2]])[: len(classes)]
    before[first[:-1]] = end
    return last, before


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word hash occurs in all texts, text ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(part["text"])[0] for part in slices(batch, "text")]
            if found:
                words, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"]
                )

    found = texts.select("text").mapInArrow(count, "word long, n long")
    return stored(found.groupBy("word").agg(F.sum("n").alias("count")), "word-counts")


def train(texts: DataFrame, model: WordModel, classes: Known, batch_tokens: int = 4096) -> WordModel:
    """Train on every text: in each task from the same start, then averaged."""
    end = int(classes.find(np.array([END]))[0])

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = Trainer(model, seed=TaskContext.get().partitionId()), 0
        for batch in batches:
            for part in slices(batch, "text"):
                words, first = tokens(part["text"])
                own = classes.find(words)
                last, before = contexts(own, first, end)
                for a in range(0, len(own), batch_tokens):
                    b = a + batch_tokens
                    trainer.step(last[a:b], before[a:b], own[a:b])
                seen += len(own)
        if seen:
            vector = trainer.model.vector().astype(np.float64)
            columns = [np.arange(len(vector)), vector * seen, np.full(len(vector), float(seen))]
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, columns)), ["place", "weighted", "seen"]
            )

    parts = texts.select("text").mapInArrow(refine, "place long, weighted double, seen double")
    mean = parts.groupBy("place").agg(F.sum("weighted") / F.sum("seen")).orderBy("place").collect()
    return model.with_vector(np.array([row[1] for row in mean])) if mean else model


def score(
    documents: DataFrame, is_training: Column, n_classes: int = 511, n_frequent: int = 250_000
) -> DataFrame:
    """Score every whole text (doc_id, text), learning from the rows where ``is_training``.

    Returns for each row its tokens (words and one end), how many of them the
    training texts hold, the training texts' number of tokens, and the base-10
    log-probability by add-one unigram counts (``base_score``) and by the neural model
    (``score``). Null and empty texts are the end alone.
    """
    training = documents.filter(is_training)
    counts = count_words(training)
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("word")).first()
    top = counts.orderBy(F.desc("count"), "word").limit(n_frequent).toPandas()
    words, often = top["word"].to_numpy(np.int64).view(np.uint64), top["count"].to_numpy(np.int64)
    frequent = Known(words, often)
    classes = Known(words[:n_classes], np.arange(1, len(words[:n_classes]) + 1))
    n_rare = n_all - int(often[:n_classes].sum())
    start = WordModel.start(np.concatenate([[n_rare], often[:n_classes]]))
    model = train(training, start, classes)
    normalisers = model.normalisers().astype(np.float32)
    end = int(classes.find(np.array([END]))[0])
    all_log = np.log10(n_all + n_distinct + 1)
    rare_log = np.log10(n_rare + n_distinct - len(classes.words) + 1)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text"):
                found, first = tokens(part["text"])
                size, n = part.num_rows, np.diff(first)
                owner = np.repeat(np.arange(size), n)
                count, own = frequent.find(found), classes.find(found)
                last, before = contexts(own, first, end)
                chance = model.log_chances(last, before, own, normalisers) / np.log(10)
                share = np.log10(count + 1.0)
                chance = chance + np.where(own == 0, share - rare_log, 0)
                # What is not among the frequent words gets its count later, once for each text.
                rest = np.flatnonzero(count == 0)
                order = rest[np.lexsort((found[rest], owner[rest]))]
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(owner[order]) != 0) | (found[order][1:] != found[order][:-1])
                times = np.diff(np.append(np.flatnonzero(new), len(order)))
                yield rows_of(
                    row=row + np.arange(size),
                    doc_id=part["doc_id"],
                    # Any value that spreads these rows; they need no count.
                    word=row + np.arange(size),
                    n=np.zeros(size, np.int64),
                    n_tokens=n,
                    n_known=np.bincount(owner, count > 0, size).astype(np.int64),
                    base_score=np.bincount(owner, share, size) - n * all_log,
                    score=np.bincount(owner, chance, size),
                )
                yield rows_of(
                    row=row + owner[order[new]],
                    word=found[order[new]].view(np.int64),
                    n=times,
                )
                row += size

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(evaluate, SCORED)
    known = F.coalesce("count", F.lit(0))
    share = F.col("n") * F.log10(known + F.lit(1.0))
    joined = rows.join(counts, "word", "left").select(
        "row",
        "doc_id",
        "n_tokens",
        (F.coalesce("n_known", F.lit(0)) + F.when(known > 0, F.col("n")).otherwise(0)).alias("known"),
        (F.coalesce("base_score", F.lit(0.0)) + share).alias("base"),
        (F.coalesce("score", F.lit(0.0)) + share).alias("neural"),
    )
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        F.sum("known").alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"),
        F.sum("neural").alias("score"),
    ).drop("row")


_ARROW = {"long": pa.int64(), "double": pa.float64()}


def rows_of(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """A batch of SCORED; columns that are not given are null."""
    size, arrays, names = len(columns["row"]), [], []
    for field in SCORED.split(", "):
        name, kind = field.split()
        given = columns.get(name)
        arrays.append(pa.nulls(size, _ARROW[kind]) if given is None else pa.array(given, _ARROW[kind]))
        names.append(name)
    return pa.RecordBatch.from_arrays(arrays, names)
