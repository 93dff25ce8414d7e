"""SimHash groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from bourse.llm import simhash

COLUMNS = "doc_id long, text string, fingerprint string, cell int"


def groups_of_all_pairs(prints, radius):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= radius:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in prints}


@pytest.fixture(scope="module")
def rows():
    # Made-up words, with small edits so that some fingerprints differ in few bits.
    draw = random.Random(1)
    base = [" ".join(draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(150)) for _ in range(12)]
    texts = [*base, *base[:3], None, "", "  \n", "One two", "one TWO", "x"]
    for text in base[:6]:
        for _ in range(6):
            words = text.split()
            words[draw.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    texts.append("long " * 70_000)
    return [(i * 7 % 1000, t, "clash", 1) for i, t in enumerate(texts)]


def test_groups_equal_those_of_all_pairs(spark, rows):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()}
    prints = {i: simhash.text_fingerprint(t) for i, t, *_ in rows}
    assert {i: r["fingerprint"] for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == groups_of_all_pairs(prints, simhash.MAX_BITS)


@pytest.mark.parametrize("segments", [1, 2, 4, 8])
def test_links_do_not_depend_on_the_tiles(spark, monkeypatch, segments):
    monkeypatch.setattr(simhash, "SEGMENTS", {2**63: segments})
    monkeypatch.setattr(simhash, "GROUP_ROWS", 16)
    draw = random.Random(segments)
    centre = draw.getrandbits(64)
    near = {centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(60)}
    prints = {i: int(np.uint64(p).astype(np.int64)) for i, p in enumerate(sorted(near))}
    nodes = spark.createDataFrame([(p, i) for i, p in prints.items()], "fingerprint long, node long")
    edges = simhash.fingerprint_links(nodes).collect()
    joined = groups_of_all_pairs(prints, simhash.MAX_BITS)
    parent = {i: i for i in prints}
    for _ in prints:
        for e in edges:
            parent[e["a"]] = parent[e["b"]] = min(parent[e["a"]], parent[e["b"]])
    assert parent == joined


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (3, "A b c d"), (3, "A b c d"), (9, "other words here"), (None, "x")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in simhash.one_of_each(docs).collect()) == [3, 9]
    assert simhash.one_of_each(docs.where("false")).count() == 0
