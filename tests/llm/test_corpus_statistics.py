"""Collocations, hard negatives and shards against plain Python on small
made-up rows, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from resaleflow.llm import collocations, hard_negatives, queries, sharding

DOCS = "doc_id long, text string, lang string, n long, shard int"


def plain_collocations(rows, least, most):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", small):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i : i + k]) for k in range(1, 5) for i in range(len(own) - k + 1))
    found = []
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if a >= least and len(p) > 1}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * frequent[p[i : i + k]]}
        rows = []
        for phrase in frequent.keys() - inside:
            a = frequent[phrase]
            score, _, left, right = min((2_000_000 * a // (of[phrase[:k]] + of[phrase[k:]]), k, of[phrase[:k]], of[phrase[k:]]) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return found


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(9)
    words = ["New", "york", "a", "of", "the", "é x", "漢字", "b", "c\x00d", "tab\tword"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(words, range(10, 0, -1), k=40)) + rng.choice([".", "\n", "\r", " ", "!?"]) + "new york city") for _ in range(150)]
    rows += [("en", None), ("fr", ""), ("fr", " \t"), *[("en", "Same row, same row twice")] * 40, ("en", "loop " * 3000)]
    docs = spark.createDataFrame([(i, t, lang, 0, 0) for i, (lang, t) in enumerate(rows)], DOCS).repartition(3)
    for shard_words in (700, 10**6):
        found = collocations.best_of_each_language(collocations.collocations(docs, least=20, shard_words=shard_words), 60)
        assert sorted(tuple(r) for r in found.collect()) == sorted(plain_collocations(rows, 20, 60))
    assert collocations.best_of_each_language(collocations.collocations(docs.limit(0)), 60).count() == 0


def test_each_shard_has_a_file(spark, tmp_path):
    docs = spark.range(40).select(F.lit("en").alias("lang"), F.lit("one two three four").alias("text")).coalesce(1)
    shards = collocations.store_shards(docs, str(tmp_path), 20, 4)
    assert shards.count() == len(list((tmp_path / "shards").glob("part-*"))) == 10


def plain_negatives(rows, anchors):
    usable = {}
    for vec_id, label, vector in sorted((r for r in rows if None not in r and None not in r[2]), key=lambda r: r[1:]):
        usable.setdefault(vec_id, (label, vector))
    found = []
    for anchor in anchors & usable.keys():
        label, own = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i, other == label) for i, (other, v) in usable.items() if i != anchor)
        for positive, p, _ in [s for s in scored if s[2]][:5]:
            near = [(s, i) for s, i, same in scored if not same and 50 * -positive <= 100 * -s <= 95 * -positive][:3]
            found += [(anchor, p, rank, i, -positive, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize(("size", "together"), [(3, 20_000), (70, 4)])
def test_hard_negatives_equal_all_scores(spark, size, together):
    rng = np.random.default_rng(size)
    middles = rng.normal(size=(4, size)) * 60
    rows = [(i, int(rng.integers(3)), [int(x) for x in middles[i % 4] + rng.normal(size=size) * 40]) for i in range(400)]
    # Equal vectors, repeated ids, nulls, a shorter vector, zeros and large numbers.
    rows += [(500 + i, i % 3, rows[0][2]) for i in range(40)] + [rows[5], (6, 1, rows[9][2]), (None, 1, rows[1][2]), (601, None, rows[1][2]), (602, 1, None)]
    rows += [(603, 1, [None] * size), (604, 2, rows[0][2][:-1]), (605, 0, [0] * size), (606, 1, [10**8] * size), (607, 2, [9 * 10**7] * size)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    anchors = {i for i in range(0, 620, 9)} | {605, 606}
    found = hard_negatives.mine(frame, frame.filter(F.col("vec_id").isin(anchors)), together=together)
    expected = plain_negatives(rows, anchors)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert len(expected) > 100
    assert hard_negatives.mine(frame.limit(0), frame.limit(0)).count() == 0


def test_score_intervals_hold():
    rng = np.random.default_rng(2)
    vectors = np.rint(rng.standard_t(2, size=(300, 100)) * 50).astype(np.int64)
    codes, alignments, coded, rest = hard_negatives.encode(vectors)
    rows = {"codes": codes, "alignments": alignments, "coded": coded.astype(np.float32), "rest": rest.astype(np.float32)}
    anchors = hard_negatives.Anchors(np.arange(50), np.zeros(50, np.int64), vectors[:50])
    middle, half = anchors.intervals(slice(None), rows, slice(None))
    exact = vectors[:50] @ vectors.T
    assert (np.abs(exact - middle) <= half).all()
    # Narrow enough to rule most rows out.
    assert half.mean() < 0.3 * (np.linalg.norm(vectors[:50], axis=1)[:, None] * np.linalg.norm(vectors, axis=1)).mean()


def test_shards_hold_every_row_once(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randrange(300), "en", i, 5) for i in range(1000)]
    rows += [(7, None, None, None, None), (None, "", "en", 1, 1), (1001, "long " * 20_000, "en", 1, 1), *[(1002, "same", "en", 1, 1)] * 600]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    docs.write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    sharding.write_shuffled(stored, str(tmp_path / "out"), bucket_bytes=30_000)
    for shards in (1, 7, 8, 5000):
        placed = sharding.read_shards(spark, str(tmp_path / "out"), shards).collect()
        assert Counter(tuple(r["record"]) for r in placed) == Counter(rows)
        slots = defaultdict(list)
        for r in placed:
            slots[r["shard"]].append(r["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        sizes = [len(slots.get(s, [])) for s in range(shards)]
        assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)
    order = [r["record"]["doc_id"] for r in sorted(placed, key=lambda r: (r["shard"], r["slot"])) if r["record"]["doc_id"] not in (None, 1002)]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.2
    sharding.write_shuffled(stored.limit(0), str(tmp_path / "none"))
    assert sharding.read_shards(spark, str(tmp_path / "none"), 8).count() == 0


def test_named_jobs_cover_their_tables(spark):
    folder = scale_dir("odd")
    docs = queries.table(spark, folder, "documents")
    shards = queries.training_shards(spark, folder)
    assert shards.count() == docs.count()
    text = F.coalesce("text", F.lit("")).cast("binary")
    expected = docs.select("doc_id", (F.length(text) + 1).cast("long"), F.crc32(text))
    assert shards.select("doc_id", "size", "text_crc32").exceptAll(expected).count() == 0
    assert queries.contrast_pairs(spark, folder).count() > 0
    phrases = queries.phrase_table(spark, folder).collect()
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    assert sorted(tuple(r) for r in phrases) == sorted(plain_collocations(rows, 30, 2000))
