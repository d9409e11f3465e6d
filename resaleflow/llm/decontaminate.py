"""Benchmark items found inside documents.

An item counts as leaked if a document holds a given share of the item's
distinct word shingles. Candidates come from bottom-k MinHash signatures:
items are partitioned by size, and each partition's signatures hold one more
of the smallest shingle hashes than an item of that size may miss. A document
that holds enough of an item therefore shares a hash of its signature, however
long the document is. Candidates are verified by comparing the shingles
themselves. Everything is a Spark expression, join or aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleflow.llm.words import plain_words
from resaleflow.session import checkpoint_root


def _shingles(rows: DataFrame, id_col: str, text_col: str, size: int, width: int, text: bool) -> DataFrame:
    """One row for each shingle of ``size`` words: the id, the shingle's
    ``hash`` and, if asked for, its words as ``shingle``. A text of fewer than
    ``width`` words is also one shingle. Equal words have equal hashes whatever
    the size."""
    placed = rows.select(F.col(id_col).alias("id"), plain_words(F.col(text_col)).alias("w")).select("id", "w", F.posexplode("w").alias("at", "first"))
    inside = [F.get("w", F.col("at") + i) for i in range(1, size)]
    whole = (F.col("at") == 0) & (F.size("w") < width) if size == width else F.lit(False)
    return placed.filter(whole | (F.col("at") + size <= F.size("w"))).select(
        "id", F.xxhash64("first", *inside, *[F.lit(None).cast("string")] * (width - size)).alias("hash"), *([F.concat_ws(" ", "first", *inside).alias("shingle")] if text else [])
    )


def _document_shingles(docs: DataFrame, doc_id: str, text_col: str, sizes: list[int], width: int, text: bool) -> DataFrame:
    found = _shingles(docs, doc_id, text_col, width, width, text)
    for size in sizes:
        found = found.unionAll(_shingles(docs, doc_id, text_col, size, width, text))
    return found


def _missable(size: Column, share: float) -> Column:
    return size - F.ceil(size * F.lit(share) - F.lit(1e-9))


def signatures(items: DataFrame, share: float) -> DataFrame:
    """The smallest hashes of each item's distinct shingles (id, hash).

    Items of 2^p to 2^(p+1)-1 shingles form a size partition; its signature
    length is what its largest item needs. Shingles that fewer items share come
    first, so that items which begin alike are told apart by what differs.
    """
    shared = items.groupBy("hash").agg(F.count("*").alias("items"))
    hashed = items.join(shared, "hash").groupBy("id").agg(F.sort_array(F.collect_set(F.struct("items", "hash"))).alias("hashes"))
    largest = F.pow(F.lit(2), F.length(F.bin(F.size("hashes").cast("long")))) - 1
    return hashed.select("id", F.explode(F.slice("hashes.hash", F.lit(1), (_missable(largest, share) + 1).cast("int"))).alias("hash"))


def leaked_items(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, share: float = 0.8, least_words: int = 3, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Pairs (``doc_id``, ``item_id``) of documents and the items they hold,
    with ``item_shingles``, ``found_shingles`` and ``containment``.

    Case, punctuation and spacing make no difference. Null and blank texts
    hold nothing and are found nowhere. An item of fewer words than a shingle
    is found as one run of words, or, with fewer than ``least_words``, only as
    a whole text. Rows without an id are left out, rows that share an id
    count as one text; without documents or items there are no pairs. An item
    is a benchmark question of bounded length; the number of items and
    documents is free.
    """
    docs = docs.filter(F.col(doc_id).isNotNull()).select(doc_id, text_col)
    items = items.filter(F.col(item_id).isNotNull())
    wanted = _shingles(items, item_id, text_col, shingle_words, shingle_words, True).distinct()
    short = F.size(plain_words(F.col(text_col)))
    sizes = [r[0] for r in items.select(short.alias("n")).filter(F.col("n").between(least_words, shingle_words - 1)).distinct().collect()]
    signed = signatures(wanted, share).withColumnRenamed("id", "item")
    checkpoint_root(docs.sparkSession)
    # Few rows, read twice below; stored so that all documents are searched once.
    pairs = _document_shingles(docs, doc_id, text_col, sizes, shingle_words, False).join(signed, "hash").select("id", "item").distinct().checkpoint()
    possible = docs.join(pairs.select(F.col("id").alias(doc_id)).distinct(), doc_id, "left_semi")
    held = _document_shingles(possible, doc_id, text_col, sizes, shingle_words, True).select("id", "shingle").distinct()
    # Only candidate pairs are compared, each by the shingles of its item.
    sought = pairs.join(wanted.select(F.col("id").alias("item"), "shingle"), "item")
    found = sought.join(held, ["id", "shingle"]).groupBy("id", "item").agg(F.count("*").alias("found_shingles"))
    item_sizes = wanted.groupBy("id").agg(F.count("*").alias("item_shingles")).withColumnRenamed("id", "item")
    containment = F.col("found_shingles") / F.col("item_shingles")
    return (
        found.join(item_sizes, "item")
        .filter(containment >= share - 1e-9)
        .select(F.col("id").alias(doc_id), F.col("item").alias(item_id), "item_shingles", "found_shingles", containment.alias("containment"))
    )


def without_leaks(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents that hold no item; documents without an id stay."""
    leaked = leaked_items(docs, items, **settings)
    return docs.join(leaked.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
