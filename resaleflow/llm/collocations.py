"""Frequent word sequences, by an FM-index for each shard of the texts.

A shard holds some millions of words as numbers. Its suffixes are sorted as far
as the longest phrase reaches, which gives the Burrows-Wheeler transform, and
every phrase is an interval of that order. An interval is extended to the left
through the transform; to the right, it lies inside the interval of its
beginning. So one pass for each length yields all phrases with their counts,
which are added up across shards.

Most sequences are rare. Phrases are therefore counted by hashes first, the
short ones before the long ones, and a phrase is only followed where both its
beginning and its end are frequent. In the end only frequent phrases are written
out, with exact counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from resaleflow.operators.ordering import number_rows
from resaleflow.session import run_folder

# Bytes after which a piece ends; words end at spaces and tabs as well.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# Never part of a UTF-8 text.
END = b"\xff"
MARKS = bytes(END[0] if b in PIECE_ENDS else b for b in range(256))
# The words of a shard by number, from one; how often each number occurs, from
# zero; and the rest of the index.
SHARD = "shard long, langs array<string>, lang_at binary, words array<string>, hashes binary, sizes binary, later binary"
SHARD_NAMES = [field.split()[0] for field in SHARD.split(", ")]
COUNTS = "lang string, phrase string, words int, n long"
COUNT_NAMES = [field.split()[0] for field in COUNTS.split(", ")]


def pack(values: np.ndarray) -> bytes:
    """Integers by their differences, the high bytes apart from the low ones, so
    that values which mostly rise compress well."""
    return np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind)[:, 0], dtype=kind)


def order_of(keys: np.ndarray) -> np.ndarray:
    """The places of keys, which are not negative, in rising order; equal keys
    keep theirs. Key and place are sorted as one number where both fit."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether each value is a wanted one. A table of their low bits rules most out."""
    low, possible, found = np.uint64((1 << 22) - 1), np.zeros(1 << 22, bool), np.zeros(len(values), bool)
    possible[wanted & low] = True
    rest = np.flatnonzero(possible[values & low])
    found[rest] = np.isin(values[rest], wanted)
    return found


class Index:
    """An FM-index over word numbers, of which zero ends a piece. A row stands
    for a suffix; rows are sorted by the suffixes' first words."""

    def __init__(self, sizes: np.ndarray, later: np.ndarray):
        self.sizes, self.later = sizes, later
        self.first = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.new_word = np.diff(self.first, prepend=-1) != 0

    @classmethod
    def of(cls, text: np.ndarray, depth: int) -> Index:
        """Sorts suffixes by ``depth`` words or more. The text ends with zero."""
        rank, known, order = text.astype(np.int64), 1, None
        while order is None or known < depth:
            pair = rank * (int(rank.max()) + 1) + np.append(rank[known:], np.zeros(min(known, len(rank)), np.int64))
            order = order_of(pair)
            rank[order] = np.cumsum(np.diff(pair[order], prepend=-1) != 0)
            known *= 2
        # The transform holds the word before each suffix. Sorted by word, it
        # gives for each row the row of the suffix that starts a word later.
        return cls(np.bincount(text).astype(np.int32), order_of(text[order - 1]).astype(np.int32))

    def extend(self, interval: np.ndarray) -> np.ndarray:
        """The interval of each row for phrases of one word more: a word and
        an interval that it extends to the left."""
        return np.cumsum(self.new_word | (np.diff(interval[self.later], prepend=-1) != 0))

    def phrases(self, interval: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and size of the intervals of wanted rows."""
        heads = np.flatnonzero(np.diff(interval, prepend=-1) != 0)
        sizes = np.diff(np.append(heads, len(interval)))
        return heads[wanted[heads]], sizes[wanted[heads]]

    def hashes(self, words: np.ndarray, rows: np.ndarray, length: int) -> np.ndarray:
        """48-bit hashes of the phrases with which rows start."""
        found = np.zeros(len(rows), np.uint64)
        for _ in range(length):
            found = (found + words[self.first[rows]]) * np.uint64(0x9E3779B97F4A7C15)
            rows = self.later[rows]
        return found >> np.uint64(16)

    def frequent_phrases(self, words: np.ndarray, frequent: np.ndarray, known: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Length, first rows, numbers and hashes of phrases whose beginning and
        end may be frequent. ``frequent`` has the hashes of frequent phrases of
        up to ``known`` words; of these lengths only they are listed."""
        open_, interval = self.first > 0, np.cumsum(self.new_word)
        for length in range(1, longest + 1):
            if length > 1:
                interval, open_ = self.extend(interval), open_ & open_[self.later]
            rows, n = self.phrases(interval, open_)
            found = self.hashes(words, rows, length)
            if length <= known:
                kept = among(found, frequent)
                rows, n, found = rows[kept], n[kept], found[kept]
                edges = np.zeros(len(interval) + 1, np.int8)
                edges[rows] += 1
                edges[rows + n] -= 1
                open_ = np.cumsum(edges[:-1], dtype=np.int8) > 0
            yield length, rows, n, found


class Shard:
    """Texts as word numbers. Equal words of different languages have
    different numbers."""

    def __init__(self):
        numbers = count(1)
        self.vocabulary: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(numbers.__next__, {END: 0}))
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        words = text.lower().translate(MARKS).replace(END, b" \xff ").split()
        known = self.vocabulary[lang]
        self.parts += [np.fromiter(map(known.__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
        self.size += len(words) + 1

    def row(self, number: int, depth: int) -> pa.RecordBatch:
        index = Index.of(np.concatenate(self.parts), depth)
        langs, size = list(self.vocabulary), sum(len(v) - 1 for v in self.vocabulary.values())
        words, lang_at, hashes = [""] * (size + 1), np.zeros(size + 1, np.int32), np.zeros(size + 1, np.uint64)
        for at, lang in enumerate(langs):
            own, of_lang = self.vocabulary[lang], xxhash.xxh64_intdigest(lang)
            places = np.fromiter(own.values(), np.int32, len(own))
            lang_at[places] = at
            hashes[places] = np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own)) ^ np.uint64(of_lang)
            for word, place in own.items():
                words[place] = word
        words[0] = b""
        named = [w.decode(errors="replace") for w in words]
        values = [number, langs, lang_at.tobytes(), named, hashes.tobytes(), pack(index.sizes), pack(index.later)]
        kinds = [pa.int64(), pa.list_(pa.string()), pa.binary(), pa.list_(pa.string()), *[pa.binary()] * 3]
        return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], SHARD_NAMES)


def store_shards(docs: DataFrame, folder: str, shard_words: int, depth: int) -> DataFrame:
    """Indexes the texts of ``lang`` and ``text`` by shards, stored in ``folder``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, Shard()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                shard.add(lang, text.as_py())
                if shard.size >= shard_words:
                    yield shard.row(number, depth)
                    number, shard = number + 1, Shard()
        if shard.size:
            yield shard.row(number, depth)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Parquet holds at least a hundred rows in memory before it writes them, and
    # reads them back together. A file for each shard bounds that to one shard,
    # however many a task makes.
    texts.mapInArrow(cut, SHARD).write.option("maxRecordsPerFile", 1).parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(SHARD).parquet(f"{folder}/shards")


def stored_phrases(batch: pa.RecordBatch, row: int, known: int, longest: int) -> tuple[Index, Iterator]:
    """A shard's index, and its phrases that may be frequent."""
    index = Index(unpack(batch["sizes"][row], np.int32), unpack(batch["later"][row], np.int32))
    frequent = [unpack(part, np.uint64) for part in (batch["frequent"][row].values or [])] if known else []
    words = np.frombuffer(batch["hashes"][row].as_buffer(), np.uint64)
    return index, index.frequent_phrases(words, np.concatenate([np.zeros(0, np.uint64), *frequent]), known, longest)


def count_hashes(ranges: int, known: int, longest: int):
    """A function that counts each shard's phrases of more than ``known`` words
    by hash, and packs them by range of hashes."""
    edges = np.array([(at << 48) // ranges for at in range(1, ranges)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                phrases = [(n, found) for length, _, n, found in stored_phrases(batch, row, known, longest)[1] if length > known]
                counts, found = (np.concatenate([p[i] for p in phrases]) for i in range(2))
                order = np.argsort(found)
                cuts = np.searchsorted(found[order], edges)
                packed = [pa.array([pack(part) for part in np.split(x[order], cuts)], pa.binary()) for x in (found, counts.astype(np.int32))]
                yield pa.record_batch([pa.array(np.arange(ranges, dtype=np.int32)), pa.array([batch["shard"][row].as_py()] * ranges), *packed], ["part", "shard", "found", "counts"])

    return run


def frequent_hashes(least: int):
    """A function that adds up the counts of a range of hashes and returns, to
    each shard, its hashes that are frequent in all shards together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(batch["shard"][i].as_py(), unpack(batch["found"][i], np.uint64), unpack(batch["counts"][i], np.int32)) for batch in batches for i in range(batch.num_rows)]
        found, counts = (np.concatenate([np.zeros(0, kind), *(r[i] for r in rows)]) for i, kind in ((1, np.uint64), (2, np.int32)))
        if not len(found):
            return
        # Ranges of shards are sorted already, which a stable sort makes use of.
        order = np.argsort(found, kind="stable")
        found = found[order]
        heads = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        frequent = found[heads[np.add.reduceat(counts[order], heads, dtype=np.int64) >= least]]
        kept = [pack(own[among(own, frequent)]) for _, own, _ in rows]
        yield pa.record_batch([pa.array([r[0] for r in rows]), pa.array(kept, pa.binary())], ["shard", "frequent"])

    return run


def write_phrases(longest: int):
    """A function that lists each shard's frequent phrases, and all its words
    as the empty phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                index, phrases = stored_phrases(batch, row, longest, longest)
                words, langs = batch["words"][row].values, batch["langs"][row].values
                lang_at = np.frombuffer(batch["lang_at"][row].as_buffer(), np.int32)
                totals = np.bincount(lang_at[1:], index.sizes[1:], len(langs)).astype(np.int64)
                yield pa.record_batch([langs, pa.array([""] * len(langs)), pa.array([0] * len(langs), pa.int32()), pa.array(totals)], COUNT_NAMES)
                for length, rows, n, _ in phrases:
                    own_langs, parts = langs.take(pa.array(lang_at[index.first[rows]])), []
                    for _ in range(length):
                        parts.append(words.take(pa.array(index.first[rows])))
                        rows = index.later[rows]
                    yield pa.record_batch([own_langs, pc.binary_join_element_wise(*parts, " "), pa.array(np.full(len(n), length, np.int32)), pa.array(n)], COUNT_NAMES)

    return run


def phrase_counts(docs: DataFrame, folder: str, least: int, longest: int, shard_words: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases that occur at
    least ``least`` times, and of the empty phrase, which stands for all words."""
    spark, shards = docs.sparkSession, store_shards(docs, folder, shard_words, longest)
    # A range of hashes holds about as many as one shard, whatever their number.
    ranges, known, indexes = max(1, shards.count()), 0, shards
    while known < longest:
        reach = min(longest, max(2, 2 * known))
        needed = indexes.select("shard", "sizes", "later", "hashes", *(["frequent"] if known else []))
        counted = needed.mapInArrow(count_hashes(ranges, known, reach), "part int, shard long, found binary, counts binary")
        kept = counted.repartitionById(ranges, "part").mapInArrow(frequent_hashes(least), "shard long, frequent binary")
        kept.write.mode("append").parquet(f"{folder}/frequent")
        lists = spark.read.schema("shard long, frequent binary").parquet(f"{folder}/frequent").groupBy("shard").agg(F.collect_list("frequent").alias("frequent"))
        known, indexes = reach, shards.join(lists.hint("shuffle_hash"), "shard", "left")
    counts = indexes.mapInArrow(write_phrases(longest), COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    counts.filter((F.col("n") >= least) | (F.col("words") == 0)).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


def part(phrase: Column, start: Column, length: Column) -> Column:
    """Some words of a phrase, the first being number one."""
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, shard_words: int = 1_200_000) -> DataFrame:
    """Phrases of two to ``longest`` words that occur ``least`` times or more,
    for each language: ``lang``, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of its two parts), ``n`` (all words) and ``score``.

    The score is 2,000,000 a / (l + r), rounded down, at the cut where it is
    lowest, the first such cut if there are several. A phrase that lies inside
    a longer one with at least ``covered`` per cent of its occurrences is left
    out. Phrases never cross punctuation or line breaks; letters A to Z count as
    small ones. Null and empty texts have no words, a null ``lang`` is ``und``,
    repeated rows count each time, and an empty table has no phrases.
    """
    counts = phrase_counts(docs, run_folder(docs.sparkSession, "collocations"), least, longest, shard_words)
    known = counts.filter("words > 0")
    phrases = known.filter("words > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    halves = cuts.withColumns({"left": part(F.col("phrase"), F.lit(1), F.col("k")), "right": part(F.col("phrase"), F.col("k") + 1, F.col("words"))})
    left = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = halves.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # All shorter phrases inside each longer one, with its count.
    places = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), start -> struct(start, size))))")
    inside = phrases.filter("words > 2").withColumn("at", F.explode(places)).select("lang", part(F.col("phrase"), F.col("at.start"), F.col("at.size")).alias("phrase"), "a")
    around = inside.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").filter(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a")))
    totals = counts.filter("words = 0").select("lang", "n")
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_of_each_language(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` phrases with the highest scores in each language, with their
    ``rank`` from one; ties go to the more frequent, then by phrase."""
    order = [F.col("lang"), F.desc("score"), F.desc("a"), F.col("phrase")]
    numbered = number_rows(found, order)
    first = numbered.groupBy("lang").agg(F.min("position").alias("first"))
    rank = F.col("position") - F.col("first") + 1
    return numbered.join(first, "lang").withColumn("rank", rank).filter(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
