"""Hard negatives: rows of another label that score nearly as well as a positive.

Vectors are rotated at random and stored as one-bit codes. Each code keeps its
alignment, the share of the vector that lies along it, and the next code takes
what is left over. The score of a code with an anchor is estimated by counting
bits. The rest of the vector adds at most the product of two lengths
(Cauchy-Schwarz), so every score has a certain interval. Only rows whose
interval reaches what is sought are scored, with integers; no row is missed.

Anchors are taken in groups of bounded size. Each group goes to all tasks, and
each task returns the few best rows that it has seen for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from resaleflow.session import run_folder

# Codes for each vector, and bits for each component of an anchor.
CODES, ANCHOR_BITS = 4, 6
# Anchors and rows that are compared at a time.
ANCHOR_TILE, ROW_TILE = 128, 1024
# More than the relative rounding error of an estimate.
ROUNDING = 1e-5
INDEX = "vec_id long, label long, vector binary, codes binary, alignments binary, coded float, rest float"
INDEX_NAMES = [field.split()[0] for field in INDEX.split(", ")]


@lru_cache(4)
def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))[0]


def packed(signs: np.ndarray) -> np.ndarray:
    """Truth values of the last axis as bits of 64-bit words."""
    padded = np.zeros((*signs.shape[:-1], -(-signs.shape[-1] // 64) * 64), bool)
    padded[..., : signs.shape[-1]] = signs
    return np.packbits(padded, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes (row, code, word), their alignments, the length of what they
    stand for together, and the length of the rest."""
    left = vectors.astype(float) @ rotation(vectors.shape[1])
    whole, codes, alignments = left.copy(), [], []
    for _ in range(CODES):
        signs = left >= 0
        along = np.abs(left).mean(1)
        left -= np.where(signs, along[:, None], -along[:, None])
        codes.append(packed(signs))
        alignments.append(along)
    return np.stack(codes, 1), np.stack(alignments, 1).astype(np.float32), np.linalg.norm(whole - left, axis=1), np.linalg.norm(left, axis=1)


def _fixed(column: pa.Array, kind: type) -> np.ndarray:
    """Binary values of one size as rows of an array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def build_index(vectors: DataFrame, folder: str) -> DataFrame:
    """Stores the codes of every row that takes part. Rows that share an id
    count as one, the first by label and vector."""
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    one_each = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")).select("vec_id", "row.*")
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = one_each.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("vector"))))

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            codes, alignments, coded, rest = encode(own)
            parts = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (own, codes, alignments)]
            yield pa.record_batch([batch["vec_id"], batch["label"], *parts, pa.array(coded, pa.float32()), pa.array(rest, pa.float32())], INDEX_NAMES)

    filled.select("vec_id", "label", "vector").mapInArrow(add_codes, INDEX).write.parquet(f"{folder}/index")
    return vectors.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


class Anchors:
    """A group of anchors, ready to be compared with coded rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        turned = vectors.astype(float) @ rotation(vectors.shape[1])
        self.low = turned.min(1)
        self.step = np.maximum(np.ptp(turned, axis=1), 1e-30) / ((1 << ANCHOR_BITS) - 1)
        steps = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = np.stack([packed(steps >> bit & 1 > 0) for bit in range(ANCHOR_BITS)], 1)
        written = self.low[:, None] + self.step[:, None] * steps
        self.sum = written.sum(1)
        self.length = np.linalg.norm(turned, axis=1)
        self.error = np.linalg.norm(turned - written, axis=1)

    def intervals(self, own: slice, rows: dict[str, np.ndarray], part: slice) -> tuple[np.ndarray, np.ndarray]:
        """The middle and half the width of each anchor's score with each row."""
        codes, alignments = rows["codes"][part], rows["alignments"][part]
        shape = (len(self.ids[own]), len(codes))
        low, step = self.low[own, None].astype(np.float32), self.step[own, None].astype(np.float32)
        middle = np.zeros(shape, np.float32)
        for code in range(CODES):
            shared = np.zeros(shape, np.int32)
            for bit in range(ANCHOR_BITS):
                for word in range(codes.shape[2]):
                    shared += np.left_shift(np.bitwise_count(self.planes[own, bit, word][:, None] & codes[None, :, code, word]), bit, dtype=np.int32)
            ones = np.bitwise_count(codes[:, code]).sum(1, dtype=np.int32)[None]
            middle += alignments[None, :, code] * (2 * (low * ones + step * shared) - self.sum[own, None].astype(np.float32))
        coded, rest = rows["coded"][None, part], rows["rest"][None, part]
        length, error = self.length[own, None].astype(np.float32), self.error[own, None].astype(np.float32)
        return middle, (error * coded + length * rest) * (1 + ROUNDING) + length * (coded + rest) * ROUNDING * codes.shape[2] + 1e-3


def best_of_each(found: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` highest scores of each group, ties by id. Rows are group,
    score and id."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    first = np.flatnonzero(np.diff(found[:, 0], prepend=-1))
    rank = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
    return found[rank < most]


def search(anchors: Anchors, lowest: np.ndarray, highest: np.ndarray, same_label: bool, most: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """For each anchor and each of its score ranges (a column of ``lowest`` and
    ``highest``), the ``most`` best rows of the same or of other labels: number
    of the range, score and id."""
    ranges = lowest.shape[1]
    best = np.zeros((0, 3), np.int64)
    least = lowest.astype(float)
    for batch in batches:
        rows = {k: batch[k].to_numpy() for k in ("vec_id", "label", "coded", "rest")}
        vectors, rows["alignments"] = _fixed(batch["vector"], np.int64), _fixed(batch["alignments"], np.float32)
        rows["codes"] = _fixed(batch["codes"], np.uint64).reshape(batch.num_rows, CODES, -1)
        for at in range(0, batch.num_rows, ROW_TILE):
            part, fresh = slice(at, at + ROW_TILE), [best]
            for start in range(0, len(anchors.ids), ANCHOR_TILE):
                own = slice(start, start + ANCHOR_TILE)
                middle, half = anchors.intervals(own, rows, part)
                top, bottom = middle + half, middle - half
                open_ = np.zeros(middle.shape, bool)
                for r in range(ranges):
                    open_ |= (top >= least[own, r, None]) & (bottom <= highest[own, r, None])
                open_ &= ((anchors.labels[own, None] == rows["label"][None, part]) == same_label) & (anchors.ids[own, None] != rows["vec_id"][None, part])
                a, v = np.nonzero(open_)
                a, v = a + start, v + at
                score = np.einsum("ij,ij->i", anchors.vectors[a], vectors[v])
                for r in range(ranges):
                    inside = (score >= lowest[a, r]) & (score <= highest[a, r])
                    fresh.append(np.stack([a[inside] * ranges + r, score[inside], rows["vec_id"][v[inside]]], 1))
            best = best_of_each(np.concatenate(fresh), most)
            # Once a range has enough rows, worse ones no longer count.
            full = np.flatnonzero(np.bincount(best[:, 0], minlength=len(anchors.ids) * ranges) == most)
            last = np.searchsorted(best[:, 0], full, side="right") - 1
            least.reshape(-1)[full] = best[last, 1]
    return best


def search_all(index: DataFrame, anchors: Anchors, lowest: np.ndarray, highest: np.ndarray, same_label: bool, most: int) -> DataFrame:
    """``search`` over all rows: ``range``, ``score``, ``vec_id`` and ``rank``."""
    shared = index.sparkSession.sparkContext.broadcast((anchors, lowest, highest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = search(*shared.value, same_label, most, batches)
        yield pa.record_batch([pa.array(c, pa.int64()) for c in best.T], ["range", "score", "vec_id"])

    ranked = Window.partitionBy("range").orderBy(F.desc("score"), "vec_id")
    found = index.mapInArrow(run, "range long, score long, vec_id long")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= most)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, together: int = 20_000) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same
    label, the best ``negatives`` rows of other labels whose score is between
    ``least`` and ``most`` per cent of the positive's.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of integers;
    ``anchors`` has the ``vec_id`` of some of them. A score is the inner product
    and has to fit into a long. Higher scores come first, ties by id. Rows with
    a null id, label, vector or component take no part; shorter vectors are
    filled up with zeros; without anchors or partners there are no rows.
    ``together`` bounds the anchors that are sent to the tasks at a time.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "hard-negatives")
    index = build_index(vectors, folder)
    chosen = index.select("vec_id", "label", "vector").join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    groups = max(1, -(-chosen.count() // together))
    for group in range(groups):
        own = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow().combine_chunks()
        batch = own.to_batches()[0] if own.num_rows else None
        table = Anchors(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), _fixed(batch["vector"], np.int64)) if batch else Anchors(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 1), np.int64))
        number, edge = len(table.ids), np.iinfo(np.int64)
        everything = np.full((number, 1), edge.min), np.full((number, 1), edge.max)
        near = search_all(index, table, *everything, True, positives).toArrow()
        at, rank, score, other = (near[c].to_numpy().astype(np.int64) for c in ("range", "rank", "score", "vec_id"))
        lowest, highest = np.ones((number, positives), np.int64), np.zeros((number, positives), np.int64)
        lowest[at, rank - 1], highest[at, rank - 1] = -(-least * score // 100), most * score // 100
        pairs = pa.table({"range": at * positives + rank - 1, "anchor_id": table.ids[at], "positive_id": other, "positive_score": score})
        found = search_all(index, table, lowest, highest, False, negatives)
        named = found.join(spark.createDataFrame(pairs), "range")
        columns = ["anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
        named.select(*columns).write.mode("append").parquet(f"{folder}/found")
    return spark.read.parquet(f"{folder}/found")
