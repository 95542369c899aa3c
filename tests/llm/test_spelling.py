"""Spelling variants against edit distances of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from funnelforge.llm import spelling


def one_edit(word: str, other: str) -> bool:
    if len(word) > len(other):
        word, other = other, word
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other, strict=True)) == 1
    return any(word == other[:i] + other[i + 1 :] for i in range(len(other))) and len(other) == len(word) + 1


def brute_force(texts, shortest, least, ratio):
    counts = Counter(
        re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: sorted((o for o in words if one_edit(w, o)), key=lambda o: (-words[o], o)) for w in words}
    form = {w: own[0] for w, own in near.items() if own and words[own[0]] >= ratio * words[w]}
    result = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        result.add((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return result


@pytest.mark.parametrize("shortest,places", [(6, 4_000), (2, 20)])
def test_equals_brute_force(spark, monkeypatch, shortest, places):
    monkeypatch.setattr(spelling, "PLACES_FOR_EACH_GRAM", places)
    monkeypatch.setattr(spelling, "COUNTERS", 500)
    monkeypatch.setattr(spelling, "TASK_WORDS", 300)
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 50)
    choose, texts = random.Random(8), [None, "", "12 !", "É é ß", "a" * 5_000 + " " + "a" * 4_999, "a" * 5_000]
    stems = ["".join(choose.choices(["an", "ti", "É", "o", "oo", "ß", "re"], k=choose.randint(1, 5))) for _ in range(60)]
    for _ in range(300):
        word = choose.choice(stems)
        for _ in range(choose.choice([0, 0, 0, 1, 2])):
            at = choose.randrange(len(word) + 1)
            word = word[:at] + choose.choice(["", "a", "o", "é"]) + word[at + choose.randint(0, 1) :]
        texts.append(f"{word.upper() if word.isascii() else word}, " * choose.choice([1, 2, 9, 60]))
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = spelling.group_spellings(df, "text", shortest, 2, 5)
    assert {tuple(row) for row in found.collect()} == brute_force(texts, shortest, 2, 5)


def test_empty_table(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "text string"), "text").count() == 0
