"""Language identification: averaged subword embeddings under a linear softmax.

A text's letters are folded to lower case and cut into subwords of three and
four characters, word edges included. Each subword is hashed to a row of an
embedding table; the mean of a text's rows feeds a softmax over the languages.
Both are trained by stochastic gradient descent in numpy on a bounded, stratified
sample of labelled documents. A fourth of that sample is held back to fit the
softmax's temperature and what a prediction needs to be accepted.

A softmax is sure of texts in languages it has never seen, too. So a text must also
consist of subwords that are usual in the predicted language. The bound lies between
held-back texts of known languages and the same texts judged without their language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.encoding import portions
from tillflow.llm.letters import folded

UNKNOWN = "und"
IDENTIFIED = "doc_id long, lang_pred string, score double, accepted boolean"
ROWS = 1 << 15
#: Two standard deviations of a subword's log-probability.
CHANCE = 4.0


def subwords(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subwords of all texts, and the number of the text that each belongs to."""
    codes, starts = folded(texts)
    letter = codes > 0
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    ids, places = [], []
    inner = np.flatnonzero(letter)
    ids.append(_hashed(codes[inner], codes[inner + 1], codes[inner + 2]))
    places.append(inner)
    pair = inner[letter[np.minimum(inner + 1, len(letter) - 1)]]
    ids.append(_hashed(*(codes[pair + i] for i in range(4))))
    places.append(pair)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(letter))))
    return np.concatenate(ids), owner[np.concatenate(places)]


def _hashed(*chars: np.ndarray) -> np.ndarray:
    mixed = np.full(len(chars[0]), len(chars), np.uint32)
    for char in chars:
        mixed = (mixed ^ char) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    return mixed % np.uint32(ROWS)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row of scores by language for each hashed subword
    usual: np.ndarray  # each subword's log-probability in a language, less that language's mean
    least_score: float = 0.0
    least_usual: float = -np.inf

    def logits(self, ids: np.ndarray, owner: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Scores by text and language, from the subwords of ``count`` texts and their owners."""
        sums = [np.bincount(owner, column[ids], len(count)) for column in self.weights.T]
        return np.stack(sums, 1) / np.maximum(count, 1)[:, None]

    def usualness(self, ids: np.ndarray, owner: np.ndarray, count: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How usual each text's subwords are in a language; short texts get room for chance."""
        n = np.maximum(count, 1)
        return np.bincount(owner, self.usual[ids, language[owner]], len(count)) / n + CHANCE / np.sqrt(n)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's likeliest language, its probability, and whether it is accepted.

        Texts without letters are ``und`` with probability 0 and not accepted.
        """
        ids, owner = subwords(texts)
        count = np.bincount(owner, minlength=len(texts))
        chance = softmax(self.logits(ids, owner, count))
        best = chance.argmax(1)
        names = [self.languages[i] if n else UNKNOWN for i, n in zip(best, count, strict=True)]
        score = np.where(count > 0, chance.max(1), 0.0)
        is_usual = self.usualness(ids, owner, count, best) >= self.least_usual
        return names, score, (count > 0) & (score >= self.least_score) & is_usual


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def train(
    texts: list[str],
    labels: list[str],
    width: int = 8,
    epochs: int = 4,
    batch: int = 32,
    rate: float = 4.0,
    rejected: float = 0.001,
) -> LanguageModel:
    """Fit a model; ``rejected`` is the share of right predictions that calibration may reject."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((ROWS, 1)), np.zeros((ROWS, 1)), 1.0)
    random = np.random.default_rng(0)
    target = np.searchsorted(languages, labels)
    order = random.permutation(len(texts))
    held, fitted = np.split(order, [len(order) // 4])
    table = random.normal(0, 0.1, (ROWS, width))
    output = np.zeros((width, len(languages)))
    steps = max(1, epochs * -(-len(fitted) // batch))
    for step in range(steps):
        chosen = random.choice(fitted, min(batch, len(fitted)), replace=False)
        ids, owner = subwords([texts[i] for i in chosen])
        count = np.maximum(np.bincount(owner, minlength=len(chosen)), 1)[:, None]
        rows = table[ids]
        mean = np.stack([np.bincount(owner, c, len(chosen)) for c in rows.T], 1) / count
        error = softmax(mean @ output)
        error[np.arange(len(chosen)), target[chosen]] -= 1
        pace = rate * (1 - step / steps)
        back = error @ output.T / count
        for i in range(width):
            table[:, i] -= pace * np.bincount(ids, back[owner, i], ROWS)
        output -= pace / len(chosen) * mean.T @ error
    usual = usual_subwords([texts[i] for i in fitted], target[fitted], len(languages))
    model = LanguageModel(languages, table @ output, usual)
    if len(held):
        calibrate(model, [texts[i] for i in held], target[held], rejected)
    return model


def usual_subwords(texts: list[str], target: np.ndarray, n_languages: int) -> np.ndarray:
    """Log-probabilities of hashed subwords by language, less each language's mean."""
    counts = np.full((ROWS, n_languages), 0.1)
    for a, b in portions(texts):
        ids, owner = subwords(texts[a:b])
        cells = ids.astype(np.int64) * n_languages + target[a:b][owner]
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    chance = counts / counts.sum(0)
    return np.log(chance) - (chance * np.log(chance)).sum(0)


def calibrate(model: LanguageModel, texts: list[str], truth: np.ndarray, rejected: float) -> None:
    """Fit the temperature and both bounds of acceptance on texts held back from training."""
    parts = []
    for a, b in portions(texts):
        ids, owner = subwords(texts[a:b])
        count = np.bincount(owner, minlength=b - a)
        scores = model.logits(ids, owner, count)
        own = model.usualness(ids, owner, count, truth[a:b])
        others = scores.copy()
        others[np.arange(b - a), truth[a:b]] = -np.inf
        foreign = model.usualness(ids, owner, count, others.argmax(1))
        parts.append([x[count > 0] for x in (scores, truth[a:b], own, foreign)])
    scores, truth, own, foreign = (np.concatenate(column) for column in zip(*parts))
    if not len(truth):
        return
    row = np.arange(len(truth))
    scales = 2.0 ** np.arange(-4, 5)
    loss = [-np.log(softmax(scores * s)[row, truth] + 1e-12).mean() for s in scales]
    scale = scales[int(np.argmin(loss))]
    model.weights = model.weights * scale
    chance = softmax(scores * scale)
    right = chance.argmax(1) == truth
    if right.any():
        model.least_score = min(0.5, float(np.quantile(chance.max(1)[right], rejected)))
        known = float(np.quantile(own[right], rejected))
        unknown = float(np.quantile(foreign, 0.99)) if len(model.languages) > 1 else known - 1
        model.least_usual = min(known, (known + unknown) / 2)


def fit(labelled: DataFrame, per_language: int = 600, most_chars: int = 20_000) -> LanguageModel:
    """Train on about ``per_language`` documents (text, lang) of each language.

    Of a document longer than ``most_chars`` only so much joins the sample, which bounds it.
    Rows with a null text or language are left out. The sample is drawn by the
    text's hash, so it does not depend on how the table is stored.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    counts = {lang: n for lang, n in rows.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    span = 1 << 30
    share = F.create_map(
        *(
            F.lit(x)
            for lang, n in counts.items()
            for x in (lang, min(span, span * per_language // n + 1))
        )
    )
    drawn = rows.filter(F.pmod(F.xxhash64("text"), F.lit(span)) < share[F.col("lang")])
    drawn = drawn.select(F.substring("text", 1, most_chars).alias("text"), "lang")
    sample = sorted(drawn.distinct().limit(2 * per_language * len(counts)).collect())
    return train([row.text for row in sample], [row.lang for row in sample])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: one row for each row of (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0 and never accepted.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in portions(texts):
                columns = [batch.column(0)[a:b], *map(pa.array, model.predict(texts[a:b]))]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "lang_pred", "score", "accepted"]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, IDENTIFIED)
