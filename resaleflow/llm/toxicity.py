"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over all words of the examples and the words' stems.
Each weight also grows with how surely a term tells toxic examples from
others, so that neighbours agree in tone and not just in topic. The nearest
examples by exact cosine come from an inverted index that is cut into blocks
of examples: a block is scored only while the sum of its largest weights could
still beat the neighbours found. Neighbours vote by distance and serve as
evidence. As examples keep the share of toxic documents, the vote is a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from resaleflow.llm.labelled import training_documents

SHORT_STEM, LONG_STEM = 4, 6
# Examples in a block of the index, and texts that are compared at a time.
BLOCK, TOGETHER = 256, 192
# Terms in more than one of so many examples are stored for every example.
COMMON = 20
# Texts that are split into words at a time.
SPLIT_TOGETHER = 4000
SPACED = bytes(b if b > 127 or chr(b).isalnum() or chr(b) == "_" else 32 for b in range(256))
# More than the rounding error of a cosine.
ROUNDING = 1e-5


def terms_in(texts: pa.Array) -> tuple[list[np.ndarray], pa.Array]:
    """The terms of each text, repeats included, as places in the second
    result, the different terms.

    Words are lower-cased and end at white space and at ASCII characters other
    than letters, digits and the underscore. A word's terms are the word and its
    first characters; a short word is its own stem.
    """
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    # One table lookup for each byte; no text changes its length.
    data = lower.buffers()[2]
    marked = pa.py_buffer(data.to_pybytes().translate(SPACED) if data else b"")
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(lower), [None, lower.buffers()[1], marked], offset=lower.offset))
    words = split.values.dictionary_encode()
    stems = [pc.utf8_slice_codeunits(words.dictionary, 0, size) for size in (SHORT_STEM, LONG_STEM)]
    known = pa.concat_arrays([*stems, words.dictionary]).dictionary_encode()
    terms = known.indices.to_numpy().reshape(3, -1).T.copy()
    terms[terms[:, 2] == terms[:, 1], 2] = -1
    terms[terms[:, 1] == terms[:, 0], 1] = -1
    # White space at a text's edge leaves an empty word.
    terms[pc.equal(words.dictionary, "").to_numpy(zero_copy_only=False)] = -1
    own = (terms[words.indices.to_numpy()[start:end]].ravel() for start, end in pairwise(split.offsets.to_numpy().tolist()))
    return [t[t >= 0] for t in own], known.dictionary


class Vocabulary:
    """Terms and their weights."""

    def __init__(self, idf: dict[str, float]):
        self.terms = pa.array(list(idf), pa.large_string())
        self.idf = np.array(list(idf.values()), float)

    def keys(self, texts: pa.Array) -> Iterator[bytes]:
        """What each text's vector is made of: the numbers and counts of its terms."""
        for at in range(0, len(texts), SPLIT_TOGETHER):
            found, different = terms_in(texts[at : at + SPLIT_TOGETHER])
            numbers = pc.fill_null(pc.index_in(different, value_set=self.terms), -1).to_numpy()
            for own in found:
                own = numbers[own]
                yield np.stack(np.unique(own[own >= 0], return_counts=True), 1).astype(np.int32).tobytes()

    def key(self, text: str) -> bytes:
        return next(self.keys(pa.array([text], pa.string())))

    def vector(self, key: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights, of length one unless there are none."""
        terms, counts = np.frombuffer(key, np.int32).reshape(-1, 2).T
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / (np.linalg.norm(weights) or 1.0)


class ExampleIndex:
    """Labelled examples by term. Examples with equal vectors are one entry
    that holds their number, their toxic share and their smallest id."""

    def __init__(self, vocabulary: Vocabulary, examples: list[tuple[bytes, int, int]]):
        """``examples``: key, label and document id of each."""
        merged: dict[bytes, list] = {}
        for key, label, doc_id in examples:
            entry = merged.setdefault(key, [0, 0, doc_id])
            entry[0] += 1
            entry[1] += label
            entry[2] = min(entry[2], doc_id)

        def heaviest(key: bytes) -> tuple[list[int], bytes]:
            terms, weights = vocabulary.vector(key)
            return terms[np.argsort(-weights, kind="stable")[:8]].tolist(), key

        # By heaviest terms, so that a block's examples are alike and its bounds tight.
        keys = sorted(merged, key=heaviest)
        self.vocabulary = vocabulary
        self.number, self.toxic, self.doc_id = (np.array([merged[k][i] for k in keys], np.int64) for i in range(3))
        vectors = [vocabulary.vector(k) for k in keys]
        terms = np.concatenate([np.zeros(0, np.int32), *(t for t, _ in vectors)])
        weights = np.concatenate([np.zeros(0), *(w for _, w in vectors)]).astype(np.float32)
        entries = np.repeat(np.arange(len(keys), dtype=np.int32), [len(t) for t, _ in vectors])
        found_in = np.bincount(terms, minlength=len(vocabulary.idf))
        common = np.flatnonzero(found_in * COMMON > len(keys))
        self.row = np.full(len(found_in), -1, np.int32)
        self.row[common] = np.arange(len(common))
        blocks = -(-len(keys) // BLOCK)
        self.common = np.zeros((blocks, len(common), BLOCK), np.float32)
        often = self.row[terms] >= 0
        self.common[entries[often] // BLOCK, self.row[terms[often]], entries[often] % BLOCK] = weights[often]
        self.largest = self.common.max(2).T
        order = np.argsort(terms[~often], kind="stable")
        self.entries, self.weights = entries[~often][order], weights[~often][order]
        self.sizes = np.where(self.row < 0, found_in, 0)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def nearest_of_each(self, keys: list[bytes], k: int) -> list[list[tuple[float, int]]]:
        """For each key the (cosine, entry) of the ``k`` nearest entries,
        nearest first, ties by entry."""
        blocks, width = len(self.common), len(self.common) * BLOCK
        vectors = [self.vocabulary.vector(key) for key in keys]
        terms, weights = (np.concatenate([v[i] for v in vectors]) for i in range(2))
        owner = np.repeat(np.arange(len(keys)), [len(t) for t, _ in vectors])
        # The rare terms' postings, all at once.
        sizes = self.sizes[terms]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - (np.cumsum(sizes) - sizes), sizes)
        places = np.repeat(owner * width, sizes) + self.entries[at]
        scores = np.bincount(places, weights=np.repeat(weights, sizes) * self.weights[at], minlength=len(keys) * width).astype(float)
        scores = scores.reshape(len(keys), blocks, BLOCK)
        often = self.row[terms] >= 0
        query = np.zeros((len(keys), self.common.shape[1]), np.float32)
        query[owner[often], self.row[terms[often]]] = weights[often]
        bounds = scores.max(2) + query @ self.largest + ROUNDING
        best = np.full((len(keys), k), -1.0)
        scored = np.zeros((len(keys), blocks), bool)
        for block in np.argsort(-bounds.sum(0), kind="stable").tolist():
            open_ = np.flatnonzero(bounds[:, block] >= best[:, 0])
            if not len(open_):
                continue
            scores[open_, block] += query[open_] @ self.common[block]
            scored[open_, block] = True
            used = min(BLOCK, len(self.number) - block * BLOCK)
            reached = np.concatenate([best[open_], scores[open_, block, :used]], axis=1)
            best[open_] = np.sort(np.partition(reached, -k, axis=1)[:, -k:], axis=1)
        scores[~scored] = -1.0
        found = []
        for own, least in zip(scores.reshape(len(keys), width)[:, : len(self.number)], best[:, 0], strict=True):
            near = np.flatnonzero(own >= max(least, 0.0))
            found.append([(float(own[e]), int(e)) for e in near[np.argsort(-own[near], kind="stable")][:k]])
        return found

    def nearest(self, key: bytes, k: int) -> list[tuple[float, int]]:
        return self.nearest_of_each([key], k)[0]

    def vote(self, near: list[tuple[float, int]], k: int, evidence: int = 3) -> tuple[float, list[int]]:
        """The share of toxic votes among the ``k`` nearest examples, each
        voting by its distance, and the ids of the nearest ones. Examples that
        share no term with the text have no vote."""
        votes = against = taken = 0.0
        near = [n for n in near if n[0] > 0]
        for cosine, entry in near:
            some = min(int(self.number[entry]), k - taken)
            weight = some / (1.02 - min(1.0, cosine))
            votes += weight
            against += weight * self.toxic[entry] / self.number[entry]
            taken += some
            if taken >= k:
                break
        return against / votes if votes else 0.0, [int(self.doc_id[e]) for _, e in near[:evidence]]

    def judge(self, texts: pa.Array, k: int) -> Iterator[tuple[float, list[int]]]:
        """The vote on each text."""
        keys = self.vocabulary.keys(texts) if len(self.number) else iter(())
        while group := list(islice(keys, TOGETHER)):
            yield from (self.vote(near, k) for near in self.nearest_of_each(group, k))
        if not len(self.number):
            yield from ((0.0, []) for _ in texts)


@F.arrow_udf(ArrayType(StringType()))
def distinct_terms(texts: pa.Array) -> pa.Array:
    found, different = terms_in(texts)
    return pa.array([different.take(pa.array(np.unique(own))).to_pylist() for own in found], pa.list_(pa.string()))


def telling_terms(examples: DataFrame) -> dict[str, float]:
    """All terms of the examples, and how surely each tells toxic ones from
    others: the squared log ratio of its shares over the ratio's variance."""
    toxic, clean = examples.agg(F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0))).first()
    counted = (
        examples.select("label", F.explode(distinct_terms("text")).alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
        .toArrow()
        .sort_by("term")
    )
    a, b = (counted[c].to_numpy() + 0.5 for c in ("a", "b"))
    ratio = np.log(a / (toxic + 1.0)) - np.log(b / (clean + 1.0))
    return dict(zip(counted["term"].to_pylist(), (ratio**2 / (1 / a + 1 / b)).tolist(), strict=True))


def document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """Documents with each of the terms, and all documents. A task adds up its
    own documents first."""
    shared, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary.idf)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 1, np.int64)
        for batch in batches:
            for key in shared.value.keys(batch["text"]):
                totals[np.frombuffer(key, np.int32)[::2]] += 1
            totals[size] += batch.num_rows
        used = np.flatnonzero(totals)
        yield pa.record_batch({"term": used.astype(np.int32), "n": totals[used]})

    summed = docs.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size + 1, np.int64)
    counts[summed["term"].to_numpy()] = summed["n"].to_numpy()
    return counts[:size], int(counts[size])


def train(docs: DataFrame, labels: DataFrame, most_examples: int = 8000) -> ExampleIndex:
    """Indexes at most ``most_examples`` labelled documents by all their
    terms, whose frequencies are counted over all documents."""
    examples = training_documents(docs, labels, "toxic", most_examples)
    telling = telling_terms(examples)
    vocabulary = Vocabulary(telling)
    frequencies, total = document_frequencies(docs, vocabulary)
    vocabulary.idf *= np.log((total + 1) / (frequencies + 1)) + 1
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def key(texts: pa.Array) -> pa.Array:
        return pa.array(list(shared.value.keys(texts)), pa.binary())

    rows = examples.select("doc_id", "label", key("text").alias("key")).toArrow()
    return ExampleIndex(vocabulary, list(zip(*(rows[c].to_pylist() for c in ("key", "label", "doc_id")), strict=True)))


def scorer(spark: SparkSession, index: ExampleIndex, neighbours: int = 15):
    """A function from a text column to its ``score``, the likelihood of being
    toxic, and ``evidence``, the ids of the nearest examples. Null and empty
    texts are judged like texts without any of the terms; without examples
    every score is zero."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("struct<score:double,evidence:array<bigint>>")
    def judge(texts: pa.Array) -> pa.Array:
        own = shared.value
        found = own.judge(texts, neighbours)
        kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])
        return pa.array([{"score": float(s), "evidence": e} for s, e in found], kind)

    return judge
