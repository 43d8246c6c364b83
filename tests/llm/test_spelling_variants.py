"""Near words and forms equal those of comparing all words with each other."""

from __future__ import annotations

import random

from tillflow.llm.spelling_variants import last_forms, spelling_variants


def near(one: str, two: str) -> bool:
    if len(one) < len(two):
        one, two = two, one
    if len(one) == len(two):
        return sum(a != b for a, b in zip(one, two)) == 1
    return any(one[:i] + one[i + 1 :] == two for i in range(len(one)))


def test_matches_all_pairs(spark):
    chance = random.Random(3)
    words = {"".join(chance.choices("abé", k=chance.randint(3, 7))): chance.choice([1, 2, 9, 60]) for _ in range(150)}
    words |= {"aaaaaaaa": 3, "aaaaaaa": 20, "b" * 30_000: 2, "b" * 30_001: 12}
    texts = [None, "", "12 - 3", *(f"{word.replace('a', 'A')}, " * n for word, n in words.items())]
    table = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, n int, word string")
    found = {row.word: row for row in spelling_variants(table, 4, 2, 5).collect()}

    words = {word: n for word, n in words.items() if len(word) >= 4 and n >= 2}
    assert found.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        others = sorted((x for x in words if abs(len(x) - len(word)) < 2 and near(x, word)), key=lambda x: (-words[x], x))
        assert (found[word].n, found[word].n_near) == (n, len(others))
        if others and words[others[0]] >= 5 * n:
            forms[word] = others[0]
    for word in words:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        assert (found[word].form, found[word].root, found[word].form_n) == (form, root, words.get(form))


def test_chains_of_any_length_end_at_their_last_word(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(11)]
    found = last_forms(spark.createDataFrame(chain, "word string, form string")).collect()
    assert {(row.word, row.root) for row in found} == {(word, "w11") for word, _ in chain}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
