"""The Merkle manifest against a direct computation over small tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from bourse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, copied string, siblings int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text) -> str:
    fields = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def grow(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and each node's siblings per level."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place // 16 * 16
            siblings[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 16])))
            places[i] = place // 16
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def expected(rows) -> list[tuple]:
    sources = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id, leaf(r, r.text))):
        sources.setdefault(row.source, []).append(row)
    ordered = [sources[s] for s in sorted(sources, key=lambda s: (s is not None, (s or "").encode()))]
    trees = [grow([leaf(r, r.text) for r in rows]) for rows in ordered]
    root, above = grow([subroot for subroot, _ in trees])
    found = []
    for rows, (subroot, below), top in zip(ordered, trees, above):
        for row, path in zip(rows, below):
            folded = leaf(row, row.copied)
            for left, right in path + top:
                folded = sha(left + folded + right)
            found.append((row.doc_id, leaf(row, row.text), subroot, root, path + top, folded, folded == root))
    return found


def audited(rows):
    return [
        (r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings], r.folded_root, r.verified)
        for r in manifest.audit(rows, {"text": "copied"}).collect()
    ]


@pytest.mark.parametrize("levels", [2, 3])
def test_digests_and_proofs_match_a_direct_computation(spark, monkeypatch, levels):
    """Also with blocks so small that a source's blocks form rounds of their own."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 16**levels)
    sizes = {None: 1, "": 16, "a": 17, "ä": 257, "b": 600, "é ": 2}
    sources = [s for s, n in sizes.items() for _ in range(n)]
    # Texts are invented; every seventh copy differs.
    rows = [
        (i * 7 % 1009, s, "en" if i % 3 else None, i if i % 5 else None, None if i % 11 == 0 else f"Text ü {i}", None, i)
        for i, s in enumerate(sources)
    ]
    rows = spark.createDataFrame([r[:5] + (r[4] if r[0] % 7 else "altered",) + r[6:] for r in rows], SCHEMA)
    found = audited(rows)
    assert sorted(found, key=lambda r: r[1]) == sorted(expected(rows.collect()), key=lambda r: r[1])
    assert {r[-1] for r in found} == {True, False}


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    row = (1, "a", "en", 4, "text", "text", 0)
    rows = spark.createDataFrame([row, row, (None,) + row[1:], (None,) * 7], SCHEMA)
    found = audited(rows)
    assert len(found) == 4 and all(r[-1] for r in found)
    key = lambda r: (r[1], str(r[4]))
    assert sorted(found, key=key) == sorted(expected(rows.collect()), key=key)


def test_one_document_is_its_own_root(spark):
    (found,) = manifest.audit(spark.createDataFrame([(1, "a", "en", 4, "text", "", 0)], SCHEMA)).collect()
    assert found.leaf == found.subroot == found.root == found.folded_root and found.siblings == [] and found.verified


def test_an_empty_table_gives_no_rows(spark):
    assert manifest.audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_any_changed_field_fails(spark):
    rows = spark.createDataFrame([(i, "a", "en", 4, "text", "text", i) for i in range(40)], SCHEMA)
    for field, value in {"source": F.lit("b"), "lang": F.lit(None).cast("string"), "n_chars": F.lit(5), "doc_id": F.lit(99)}.items():
        changed = rows.withColumn("found", F.when(rows.doc_id == 3, value).otherwise(F.col(field)))
        failed = manifest.audit(changed, {field: "found"}).where("not verified").collect()
        assert [r.doc_id for r in failed] == [3]
