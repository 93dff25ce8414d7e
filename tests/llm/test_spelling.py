"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from bourse.llm import spelling

# Invented words: stems, and misspellings with a letter more, less or changed.
STEMS = ["therein", "station", "stations", "großen", "élevée", "aaaaa", "aaaaaa", "banana", "bananas", "cabana", "stone"]


def misspelled(word: str, dice: random.Random) -> str:
    place, letter = dice.randrange(len(word)), dice.choice("aeinßÿz")
    return word[:place] + dice.choice(["", letter, letter + word[place]]) + word[place + 1 :]


def sample(seed: int, size: int) -> list[str]:
    dice = random.Random(seed)
    words = [dice.choice(STEMS) for _ in range(size)]
    words += [misspelled(dice.choice(STEMS), dice) for _ in range(size)]
    return words + [misspelled(misspelled(dice.choice(STEMS), dice), dice) for _ in range(size)]


def distance_is_one(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    shorter = {a[:i] + a[i + 1 :] for i in range(len(a))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return b in shorter


def expected(words: list[str]) -> dict[str, tuple]:
    n = {w: k for w, k in Counter(words).items() if len(w) >= 5 and k >= 3}
    near = {w: sorted((v for v in n if distance_is_one(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] for w, v in near.items() if v and n[v[0]] >= 2 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("held, visiting, leaf", [(50_000, 200_000, 4_096), (7, 20, 1)])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, held, visiting, leaf):
    """Also with subtrees split over several tasks and a search that branches to the last level."""
    monkeypatch.setattr(spelling, "HELD_WORDS", held)
    monkeypatch.setattr(spelling, "VISITING_WORDS", visiting)
    monkeypatch.setattr(spelling, "LEAF_PAIRS", leaf)
    words = sample(1, 1500)
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {r.word: tuple(r[1:]) for r in found} == expected(words)
    assert len(found) == len({r.word for r in found})
    assert any(r.form and r.root != r.form for r in found)


def test_search_finds_all_pairs_within_the_budget():
    words = sorted(set(sample(2, 300)))
    counts = spelling.letter_counts(words)
    assert counts.sum(axis=1).tolist() == [len(w) for w in words]
    order = np.lexsort(counts.T[::-1])
    found = {(i, int(order[j])) for a, b in spelling.search(counts[order], counts) for i, j in zip(a.tolist(), b.tolist())}
    apart = counts[:, None] - counts[None]
    within = (np.maximum(apart, 0).sum(2) <= 1) & (np.maximum(-apart, 0).sum(2) <= 1)
    assert found == {tuple(p) for p in np.argwhere(within).tolist()}


def test_words_of_texts(spark):
    texts = [(1, "Ein GROẞES Haus, élan; x1y"), (2, None), (3, ""), (None, "ÀÉ-ab")]
    found = spelling.words_of(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.word) for r in found) == sorted(
        [(1, "ein"), (1, "gro"), (1, "es"), (1, "haus"), (1, "élan"), (1, "x"), (1, "y"), (0, "ÀÉ"), (0, "ab")]
    )


def test_odd_tables(spark):
    long = "a" * 40_000
    rows = [(w, 1) for w in [None, None, "", "abc"] + 3 * [long] + 6 * [long + "b"] + 2 * ["abcdef"]]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()
    assert {(r.word, r.form, r.n, r.n_near) for r in found} == {(long, long + "b", 3, 1), (long + "b", None, 6, 1)}
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
