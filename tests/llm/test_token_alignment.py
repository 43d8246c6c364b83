"""Scores equal those of encoding whole texts and counting every pair of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillflow.llm import token_alignment as alignment

FOLDER = os.environ["TOKENIZER_DIR"]
with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as file:
    DEFINITION = file.read()
with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
    MODEL = file.read()

TEXTS = [
    None, "", " ", "  ", "a", "a ", " a  b \n\n  c\t d\n", "\n", "The miller's 12 sacks, e.g. flour.\nNo more",
    "<|endoftext|> <s> </s><0x0A>", "naïve café 東京 😀 ▁ gone", "naïve café 東京 😀\xa0x \x85 y\x1c z", "if (a) {\r\n  b;\r\n}\r\rend\r\n c.",
    "the the the " * 900, "é" * 3000,
]


def by_whole_text(text):
    """Ids of both kinds, their groups and links; whole texts encoded at once."""
    one, two = Tokenizer.from_str(DEFINITION), SentencePieceProcessor(model_proto=MODEL)
    one.encode_special_tokens = True
    if not text or "▁" in text:
        return [], [], [], []
    a, ids = one.encode(" " + text, add_special_tokens=False), two.encode(text)
    own = alignment.aligner(DEFINITION, MODEL)
    ends_a = np.cumsum([len(own.a_bytes[i]) for i in a.ids]).tolist()
    ends_b = np.cumsum([len(own.b_bytes[i]) for i in ids]).tolist()
    assert ends_a[-1] == ends_b[-1] == len(text.encode()) + 1
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        m, n = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append(f"{','.join(map(str, a.ids[i:m]))}|{','.join(map(str, ids[j:n]))}")
        links.append((a.ids[m - 1], ids[n - 1]))
        i, j = m, n
    return a.ids, ids, groups, links


def test_matches_whole_texts(spark):
    rows = list(enumerate(TEXTS)) + [(None, "a b"), (3, "a b")]
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, pair string")
    found = alignment.alignment_scores(table, DEFINITION, MODEL).collect()
    expected = [by_whole_text(text) for _, text in rows]
    counts = Counter(link for *_, links in expected for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    lines = [
        (
            doc_id, len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for (doc_id, _), (a, b, groups, links) in zip(rows, expected)
    ]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, lines))


def test_pairs_count_links_and_documents(spark):
    table = spark.createDataFrame([(i, "sea " * (i % 5)) for i in range(600)], "doc_id long, text string")
    pairs = alignment.pair_counts(alignment.align(table, DEFINITION, MODEL)).collect()
    word = max(pairs, key=lambda row: row.links)
    assert (word.links, word.documents, word.best) == (1200, 480, True)


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_scores(table, DEFINITION, MODEL).count() == 0
