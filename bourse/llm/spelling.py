"""Spelling variants: each rare word's frequent neighbour at one letter's distance.

Words are arranged in a trie by how often they use successive groups of
letters.  One inserted, deleted or replaced letter adds at most one to one of
these counts and takes at most one from another, so a depth-first search that
may spend one surplus and one deficit reaches every word that near; the words
at the leaves are then compared letter by letter.  The trie's upper levels are
the keys by which Spark deals its subtrees, and the words that may have a
neighbour there, to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.staging import Staging
from bourse.plans.joins import sized_broadcast

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form occurs at least this many times as often as the word.
MIN_RATIO = 2

#: The letters counted at each level of the trie; the last level counts all others.
LETTER_GROUPS = (*"eaintrosludhcmgpbfv", "kw", "qy", "jxz")
#: Upper levels whose counts name a subtree, the unit that goes to a task.
CELL_LEVELS = 4
#: Base of the number that these counts form.  Longer words may share a number, which adds work but no wrong result.
CELL_BASE = 2**15

#: Words that a task holds in its part of the trie, and words that it looks up there, at most (on average).
HELD_WORDS = 50_000
VISITING_WORDS = 200_000
#: Pairs of a visitor and a held word at which the search stops branching and compares all counts at once.
LEAF_PAIRS = 4_096


def words_of(documents: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters in the texts, A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def word_counts(words: DataFrame) -> DataFrame:
    """``(word, n)`` of the words that are long and frequent enough, from one row per occurrence."""
    return words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def _cell(word: Column) -> Column:
    counts = [F.regexp_count(word, F.lit(f"[{letters}]")).cast("long") for letters in LETTER_GROUPS[:CELL_LEVELS]]
    return sum((n * CELL_BASE**i for i, n in enumerate(counts)), F.lit(0).cast("long"))


def _steps() -> list[int]:
    """Differences from a word's cell to those that hold words near it: one surplus, one deficit, both or none."""
    units = [0] + [CELL_BASE**i for i in range(CELL_LEVELS)]
    return sorted({more - less for more in units for less in units})


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word (a row) uses each letter group (a column)."""
    levels = len(LETTER_GROUPS) + 1
    group_of = np.full(256, levels - 1)
    for level, letters in enumerate(LETTER_GROUPS):
        group_of[[ord(c) for c in letters]] = level
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
    word_of = np.repeat(np.arange(len(words)), [len(w) for w in words])
    groups = group_of[np.minimum(letters, 255)]
    return np.bincount(word_of * levels + groups, minlength=len(words) * levels).reshape(len(words), levels)


def one_edit(a: str, b: str) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    same = 0
    while same < len(a) and a[same] == b[same]:
        same += 1
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def half_hashes(words: list[str]) -> np.ndarray:
    """Hashes of each word's first and last half, as for a word of its length and as for one a letter shorter."""
    sizes = [(len(w), len(w) - 1) for w in words]
    halves = [[hash(w[: n // 2]) for n in both] + [hash(w[len(w) - n + n // 2 :]) for n in both] for w, both in zip(words, sizes)]
    return np.array(halves, dtype=np.int64).reshape(len(words), 2, 2)


def share_half(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which pairs begin or end alike, as two words do that differ in one place.

    ``a`` and ``b`` are their half hashes; ``longer`` is by how many letters
    the first word is the longer one.
    """
    rows = np.arange(len(a))
    a, b = a[rows, :, np.maximum(longer, 0)], b[rows, :, np.maximum(-longer, 0)]
    return (a == b).any(axis=1)


def search(held: np.ndarray, visiting: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (in visiting, in held) of all pairs whose counts differ by one surplus and one deficit at most.

    ``held`` is in lexicographic order, so a trie node is a stretch of its
    rows.  Visitors go down together; a branch keeps those with budget left.
    """
    nobody = np.zeros(len(visiting), dtype=int)
    stack = [(0, 0, len(held), np.arange(len(visiting)), nobody, nobody)]
    while stack:
        level, first, last, who, surplus, deficit = stack.pop()
        if not len(who):
            continue
        if level == held.shape[1] or (last - first) * len(who) <= LEAF_PAIRS:
            apart = visiting[who, None, level:] - held[None, first:last, level:]
            more = surplus[:, None] + np.maximum(apart, 0).sum(axis=2)
            less = deficit[:, None] + np.maximum(-apart, 0).sum(axis=2)
            a, b = np.nonzero((more <= 1) & (less <= 1))
            yield who[a], first + b
            continue
        counts, starts = np.unique(held[first:last, level], return_index=True)
        for count, start, end in zip(counts, starts, [*starts[1:], last - first]):
            apart = visiting[who, level] - count
            more, less = surplus + np.maximum(apart, 0), deficit + np.maximum(-apart, 0)
            left = (more <= 1) & (less <= 1)
            stack.append((level + 1, first + start, first + end, who[left], more[left], less[left]))


def _neighbours(group: pd.DataFrame) -> pd.DataFrame:
    """Per visiting word: how many held words are near it, and the most frequent of them."""
    is_held = group["held"].to_numpy()
    held, visiting = group[is_held], group[~is_held]
    counts = letter_counts(held["word"].tolist())
    order = np.lexsort(counts.T[::-1])
    words, n, visitors = held["word"].to_numpy()[order], held["n"].to_numpy()[order], visiting["word"].tolist()
    counts, visitor_counts = counts[order], letter_counts(visitors)
    sizes, visitor_sizes = counts.sum(axis=1), visitor_counts.sum(axis=1)
    halves, visitor_halves = half_hashes(words.tolist()), half_hashes(visitors)
    near, best = np.zeros(len(visitors), dtype=int), {}
    for a, b in search(counts, visitor_counts):
        alike = share_half(visitor_halves[a], halves[b], visitor_sizes[a] - sizes[b])
        a, b = a[alike], b[alike]
        for i, j in zip(a.tolist(), b.tolist()):
            if one_edit(visitors[i], words[j]):
                near[i] += 1
                best[i] = min(best.get(i, (0, "")), (-n[j], words[j]))
    found = sorted(best)
    return pd.DataFrame(
        {
            "word": np.array([visitors[i] for i in found], dtype=object),
            "n_near": near[found],
            "best_n": [-best[i][0] for i in found],
            "best": np.array([best[i][1] for i in found], dtype=object),
        }
    )


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, n_near, best, best_n)`` of every word that has near ones, from distinct ``(word, n)``."""
    placed = counts.select("word", "n", _cell(F.col("word")).alias("own"))
    cells = placed.groupBy("own").agg(F.count("*").alias("words"))
    steps = F.explode(F.array(*(F.lit(s).cast("long") for s in _steps())))
    visits = cells.withColumn("step", steps).groupBy((F.col("own") + F.col("step")).alias("cell")).agg(F.sum("words").alias("visits"))
    sizes = sized_broadcast(
        visits.join(cells.withColumnRenamed("own", "cell"), "cell").select(
            "cell",
            F.ceil(F.col("words") / HELD_WORDS).cast("int").alias("parts"),
            F.ceil(F.col("visits") / VISITING_WORDS).cast("int").alias("turns"),
        )
    )
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    turn = F.pmod(F.xxhash64("word", F.lit(1)), F.col("turns")).cast("int")
    held = placed.withColumnRenamed("own", "cell").join(sizes, "cell").select(
        "cell", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "word", "n", F.lit(True).alias("held")
    )
    visiting = (
        placed.withColumn("step", steps)
        .select((F.col("own") + F.col("step")).alias("cell"), "word", "n")
        .join(sizes, "cell")
        .select(
            "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), turn.alias("turn"), "word", "n", F.lit(False).alias("held")
        )
    )
    found = held.unionByName(visiting).groupBy("cell", "part", "turn").applyInPandas(
        _neighbours, "word string, n_near long, best_n long, best string"
    )
    # The most frequent of all near words, the first in code point order if several are.
    first = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", F.col("first.word").alias("best"), (-F.col("first.n")).alias("best_n")
    )


def _roots(forms: DataFrame, staging: Staging) -> DataFrame:
    """``(word, root)`` for every word of ``(word, form)``: the end of its chain of forms.

    Each turn doubles the stretch of the chain that a word has behind it.
    Forms grow more frequent along a chain, so it ends.
    """
    roots, turn = staging.table("roots_0", forms.select("word", F.col("form").alias("root"))), 0
    while True:
        turn += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = staging.table(f"roots_{turn}", roots.join(further, "root", "left").select("word", "root", "further"))
        if moved.where("further is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, staging: Staging | None = None) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every distinct word of ``words``, one row per occurrence.

    Words shorter than ``MIN_LETTERS`` or rarer than ``MIN_COUNT`` take no part
    and are left out, as are nulls.  ``n_near`` counts the words that differ by
    one letter.  ``form`` is the most frequent of them (the first in code point
    order if several are), unless it is less than ``MIN_RATIO`` times as
    frequent as the word; then it is null.  ``root`` is the last form when one
    form leads to another, or the word itself.  Other columns are ignored; an
    empty table gives no rows.
    """
    staging = staging or Staging(words.sparkSession, "spelling")
    counts = staging.table("counts", word_counts(words))
    near = staging.table("near", near_words(counts))
    frequent = F.col("best_n") >= MIN_RATIO * F.col("n")
    found = staging.table(
        "found",
        counts.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best")).alias("form"),
            F.when(frequent, F.col("best_n")).alias("form_n"),
        ),
    )
    roots = _roots(found.where("form is not null"), staging)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
