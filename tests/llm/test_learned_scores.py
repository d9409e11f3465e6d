"""Learned scores: held-out accuracy, exact neighbours, and odd input."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from resaleflow.llm import queries, quality_model, toxicity


@pytest.mark.parametrize(("job", "label", "least"), [(queries.quality_scores, "quality", 0.95), (queries.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, job, label, least):
    folder = scale_dir("sf0.01")
    scored = job(spark, folder)
    assert scored.count() == queries.table(spark, folder, "documents").count()
    known = scored.filter("held_out").join(queries.table(spark, folder, "labels"), "doc_id")
    assert known.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] >= least


def test_scores_without_labels_and_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    quality = quality_model.scorer(quality_model.train(docs, labels))
    toxic = toxicity.scorer(spark, toxicity.train(docs, labels))
    rows = docs.select(quality("text").alias("q"), toxic("text").alias("t")).collect()
    assert {r["q"] for r in rows} == {0.5}
    assert {r["t"]["score"] for r in rows} == {0.0}


def test_neighbours_equal_brute_force():
    rng = random.Random(7)
    words = [f"term{i}" for i in range(30)]
    vocabulary = toxicity.Vocabulary({w[:6]: 1 + rng.random() for w in words})
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 12)) + ["other"] * rng.randrange(300)) for _ in range(1500)]
    index = toxicity.ExampleIndex(vocabulary, [(vocabulary.key(t), i % 2, i) for i, t in enumerate(texts)])
    keys = {vocabulary.key(t) for t in texts}

    def dense(key):
        vector = np.zeros(len(vocabulary.idf))
        terms, weights = vocabulary.vector(key)
        vector[terms] = weights
        return vector

    examples = np.stack([dense(k) for k in keys])
    for text in texts[:60]:
        best = np.sort(examples @ dense(vocabulary.key(text)))[::-1][:15]
        assert np.allclose([c for c, _ in index.nearest(vocabulary.key(text), 15)], best)


def test_every_telling_word_counts(spark):
    # Made-up words: each of 150 marks two toxic texts, more than any short list of words would hold.
    marks = [f"{a}{b}{c}zz" for a in "bcdfg" for b in "aeiou" for c in "klmnpr"]
    texts = [f"the river of stone {m} and light" for m in marks for _ in range(2)] + [f"the river of stone and light house{i}" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 2 * len(marks)).cast("int").alias("toxic"))
    index = toxicity.train(docs, labels)
    learned = set(marks) & set(index.vocabulary.terms.to_pylist())
    assert len(learned) > 130
    scores = [s for s, _ in index.judge(pa.array([f"light and {m} of the river" for m in sorted(learned)] + ["light and house of the river"]), 1)]
    assert min(scores[:-1]) == 1.0
    assert scores[-1] == 0.0


def test_passages_do_not_depend_on_the_length_of_the_text():
    rng = random.Random(5)
    words = [f"word{rng.randrange(3000)}" for _ in range(20_000)]
    rows = quality_model.encode_passages(" ".join(words))
    assert len(rows) == 157
    assert np.array_equal(rows[:10], quality_model.encode_passages(" ".join(words[:1280])))


def test_votes_equal_a_plain_count():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(12)]
    vocabulary = toxicity.Vocabulary({w: 1 + rng.random() for w in words})
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 5))) for _ in range(300)]
    examples = [(vocabulary.key(t), rng.randrange(2), i) for i, t in enumerate(texts)]
    index = toxicity.ExampleIndex(vocabulary, examples)
    for text in [*texts[:40], "unknown"]:
        near = index.nearest(vocabulary.key(text), 15)
        left, votes, toxic = 15, 0.0, 0.0
        for cosine, entry in near:
            # Equal examples share one entry, and so their places among the nearest.
            own = [label for key, label, doc_id in examples if key == examples[int(index.doc_id[entry])][0]]
            taken = min(len(own), left) if cosine > 0 else 0
            weight = taken / (1.02 - min(1.0, cosine))
            votes, toxic, left = votes + weight, toxic + weight * sum(own) / len(own), left - taken
        score, evidence = index.vote(near, 15)
        assert score == pytest.approx(toxic / votes if votes else 0.0)
        assert evidence == [int(index.doc_id[e]) for c, e in near if c > 0][:3]
