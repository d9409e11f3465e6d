"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if it is set in over half of the text's shingle
hashes. Fingerprints are cut into four blocks; two that differ in at most two
bits agree in at least two blocks, so only fingerprints that share a pair of
blocks with another can have a partner. Their distance is then verified
without listing the pairs of a group: fingerprints within two bits of each
other are both within one bit of some common value, and at most 65 different
fingerprints lie within one bit of a value. Work therefore grows with the
number of fingerprints, also inside a group of thousands of near copies.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleflow.llm.components import connected_components
from resaleflow.session import checkpoint_root

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at once; bounds memory for long texts.
HASHES_AT_ONCE = 65_536


def fingerprint_of(text: str, size: int) -> int:
    """The fingerprint as a signed 64-bit integer; zero without words."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends[: max(0, len(found) - size)]]
    digest = xxhash.xxh64_intdigest
    counts, n = np.zeros(BITS, np.int64), len(starts)
    for at in range(0, n, HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE], ends[min(size, len(found)) - 1 + at :], strict=False)
        hashes = np.array([digest(joined[a : b - 1], HASH_SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def fingerprints(shingle_words: int):
    """A function from a text column to 64-bit fingerprints.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words than a shingle is one shingle; null and blank texts get zero.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return fingerprint


def _block_pairs(value: Column) -> Column:
    """The fingerprint reduced to each pair of its four 16-bit blocks, with
    the pair's number."""
    blocks = [0xFFFF << (16 * b) for b in range(4)]
    masks = [blocks[a] | blocks[b] for a in range(4) for b in range(a)]
    signed = [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]
    return F.array(*(F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect fingerprints within ``max_bits`` bits.

    ``prints`` has one row for each different ``fingerprint`` with its
    ``node``. Chains of links join exactly the fingerprints that chains of
    close pairs join; not every close pair is listed.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    keyed = prints.select("node", "fingerprint", F.inline(_block_pairs(F.col("fingerprint"))))
    shared = keyed.groupBy("pair", "part").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    near = keyed.join(shared, ["pair", "part"], "left_semi").select("node", "fingerprint").distinct()
    flips = F.array(F.lit(0), *(F.lit(1 << b if b < BITS - 1 else -(1 << b)) for b in range(BITS)))
    centred = near.select(
        F.struct("node", "fingerprint").alias("member"), F.explode(flips).alias("flip"), "fingerprint"
    ).select("member", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
    # At most 65 different fingerprints lie within one bit of a centre.
    groups = centred.groupBy("centre").agg(F.collect_list("member").alias("members")).filter(F.size("members") > 1)
    first = F.array_min("members") if max_bits == 2 else F.get(F.filter("members", lambda m: m["fingerprint"] == F.col("centre")), F.lit(0))
    pairs = groups.select(first.alias("a"), F.explode("members").alias("b"))
    apart = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    return pairs.filter((apart > 0) & (apart <= max_bits)).select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``fingerprint`` and ``component_id``, the smallest id
    that can be reached over fingerprints at most ``max_bits`` bits apart.

    Repeated rows and ids keep a row each. Rows without an id get their
    fingerprint, and the component of those that share it. An empty table
    gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    own = docs.select(F.col(id_col).alias("id"), fingerprints(shingle_words)(F.col(text_col)).alias("fingerprint")).checkpoint()
    prints = own.groupBy("fingerprint").agg(F.min("id").alias("node"))
    reached = connected_components(near_links(prints.filter("node is not null"), max_bits))
    classes = prints.join(reached, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return own.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the
    smallest id. Rows without an id stay. Of rows that repeat an id, one stays.
    """
    found = near_duplicates(docs, shingle_words, max_bits, id_col)
    copies = found.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    kept = docs.join(copies, id_col, "left_anti")
    repeated = found.groupBy(id_col).agg(F.count("*").alias("n")).filter((F.col("n") > 1) & F.col(id_col).isNotNull()).select(id_col)
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, id_col, "left_anti").unionByName(kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col]))
