"""The whole corpus pipeline over a small corpus with one fault for each stage to find."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bourse.llm import passages, toxicity

# All texts and words are made up for the test; "grobble" and "snark" stand for abuse.
SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "du"]
ABUSE = ["grobble", "snark", "grobbler"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, _features string, row int"


def prose(draw, count):
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(21)
    texts = {i: prose(draw, 120) for i in range(400)}
    toxic = [i for i in texts if i % 8 == 3]
    for i in toxic:
        words = texts[i].split()
        for place in range(0, len(words), 6):
            words[place] = draw.choice(ABUSE)
        texts[i] = "you " + " ".join(words)
    passage = prose(draw, 90)
    texts |= {1000: texts[0], 1001: texts[1] + " x", 1002: f"{prose(draw, 60)} {passage} {prose(draw, 60)}", 1003: f"{prose(draw, 50)} {passage} {prose(draw, 50)}"}
    return texts, toxic, passage


def table(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", len(t), "taken", "taken", 7) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (2000, None, None, None, None, None, None, None), (2001, "", None, "s0", 0, "", "", 0)], SCHEMA)


def test_each_stage_drops_what_it_is_for(spark, corpus, scratch):
    texts, toxic, passage = corpus
    docs = table(spark, texts)
    spark.createDataFrame([(i, int(i in toxic)) for i in texts if i < 400], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{scratch}/{name.replace(' ', '-')}"
        stage(spark, docs, scratch).write.parquet(path)
        found = spark.read.parquet(path)
        assert found.columns == docs.columns
        docs, kept[name] = found, {r.doc_id: r.text for r in found.collect()}
    clean = set(texts) - set(toxic)
    assert set(kept["toxicity"]) & set(texts) == clean
    assert set(kept["near duplicates"]) & set(texts) == clean - {1000, 1001}
    left = kept["repeated passages"]
    assert passage in left[1002] and passage not in left[1003]
    assert len(left[1003].split()) < 130 and all(left[i] == texts[i] for i in clean if i < 400)
    assert set(kept["source mix"]) <= set(left)


def test_run_packs_every_document_it_keeps(spark, corpus, scratch):
    texts, toxic, _ = corpus
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in texts if i < 400], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    sums = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sums.where("n <> end or n > 2048").isEmpty()
    assert not {r.doc_id for r in pieces.select("doc_id").distinct().collect()} & {*toxic, 1000, 1001}


def test_columns_keep_their_values_whatever_their_names(spark, corpus):
    texts, _, passage = corpus
    docs = table(spark, {i: texts[i] for i in (1002, 1003)})
    names = ["spans", "_features", "row"]
    expected = sorted(map(str, docs.select("doc_id", *names).collect()))
    model = toxicity.fit(spark.createDataFrame([(i, t, int(i % 8 == 3)) for i, t in texts.items() if i < 400], "doc_id long, text string, toxic int"))
    assert model.trees is not None
    for found in (passages.remove_repeated_passages(docs), model.score(docs), passages.novel_text(docs)):
        rows = found.select("doc_id", *names).collect()
        assert set(map(str, rows)) <= set(expected) and len(rows) >= 2
