"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleflow.session import checkpoint_root

FOLDS, HELD_OUT_FOLD = 4, 2


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring; never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def training_documents(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``limit`` labelled
    documents, chosen by a hash of their ids, stored in the checkpoint folder.
    Held-out documents and rows without a label are never among them."""
    checkpoint_root(docs.sparkSession)
    usable = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    one_each = usable.groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()
