"""Byte-level BPE encoding and decoding over Arrow batches.

The vocabulary is a rank file: one base64 token and its rank a line. Bytes
are written as printable characters, which is how the tokenizers library
holds byte-level vocabularies; decoding reverses that table. Texts are cut by
the split pattern first and every piece is encoded on its own, so a worker
encodes a piece once and then looks it up.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# Pieces a worker remembers, and characters that it cuts up at once; longer
# texts are taken in runs of pieces. Both only bound memory.
REMEMBERED_PIECES = 600_000
LONG_TEXT = 1_000_000


# A character that takes two words in UTF-16.
RARE_CHARACTER = re.compile("[\U00010000-\U0010ffff]")


def plain_pattern() -> re.Pattern:
    """SPLIT_PATTERN for texts without rare characters. Python's own engine is
    faster, but has no names for letters and numbers, so it gets their ranges."""
    common = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def ranges(kind: str) -> str:
        return "".join(f"{m[0][0]}-{m[0][-1]}" for m in regex.finditer(rf"{kind}+", common))

    letter, number, space = (ranges(kind).replace("\\", r"\\") for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: visible Latin-1
    characters for themselves, the others moved up past 255 in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(moved)) for b in range(256)]


class Codec:
    """A vocabulary's encoder and byte table."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        chars = byte_characters()
        written = {token: "".join(chars[b] for b in token) for token in ranks}
        merges = [
            (written[token[:cut]], written[token[cut:]])
            for token in sorted(ranks, key=ranks.get)
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.encoder = Tokenizer(models.BPE({written[t]: r for t, r in ranks.items()}, merges))
        self.encoder.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pattern, self.plain_pattern = regex.compile(SPLIT_PATTERN), plain_pattern()
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([self.token_bytes.get(rank) for rank in range(max(self.token_bytes) + 1)], pa.binary())
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as packed 32-bit integers."""
        for group in self._groups(texts):
            if len(group[0]) > LONG_TEXT:
                pieces = (m.group() for m in self._splitter(group[0]).finditer(group[0]))
                yield b"".join(self._look_up([run])[0] for run in iter(lambda: list(islice(pieces, 65_536)), []))
            else:
                yield from self._look_up([self._splitter(text).findall(text) for text in group])

    def _splitter(self, text: str):
        return self.pattern if not text.isascii() and RARE_CHARACTER.search(text) else self.plain_pattern

    @staticmethod
    def _groups(texts: list[str]) -> Iterator[list[str]]:
        """Texts of up to LONG_TEXT characters together, or one longer text."""
        group, size = [], 0
        for text in texts:
            if group and size + len(text) > LONG_TEXT:
                yield group
                group, size = [], 0
            group.append(text)
            size += len(text)
        if group:
            yield group

    def _look_up(self, runs: list[list[str]]) -> list[bytes]:
        known = self.pieces
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        if new := list(set().union(*runs).difference(known)):
            found = self.encoder.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, np.int32)
            ends = np.searchsorted(np.array(found.word_ids), np.arange(len(new) + 1)).tolist()
            known.update(zip(new, (ids[a:b].tobytes() for a, b in pairwise(ends)), strict=True))
        return [b"".join(map(known.__getitem__, run)) for run in runs]

    def decode(self, ids: np.ndarray) -> bytes:
        return self.tokens.take(pa.array(ids)).buffers()[2].to_pybytes() if len(ids) else b""


@lru_cache(maxsize=2)
def codec(rank_lines: bytes) -> Codec:
    return Codec(rank_lines)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def _large_lists(values: list[bytes], arrow_type: pa.DataType) -> pa.Array:
    starts = np.fromiter(accumulate((len(v) // 4 for v in values), initial=0), np.int32, len(values) + 1)
    return pa.ListArray.from_arrays(starts, pa.array(np.frombuffer(b"".join(values), np.int32), arrow_type))


def encoder(spark: SparkSession, ranks: bytes):
    """A function from a text column to its token ids.

    Control strings in a text are ordinary text. Null and empty texts have no
    tokens. The ranks are a vocabulary file, about a megabyte, and travel to
    the workers by broadcast, so no worker needs the file.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return _large_lists(list(own.encode([t.as_py() or "" for t in texts])), pa.int32())

    return encode


def decoder(spark: SparkSession, ranks: bytes):
    """A function from a column of token ids to the bytes that they stand for.

    Bytes, because a token may hold part of a character; ``to_text`` turns
    them into text. Null ids give no bytes.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return pa.array([own.decode(i.values.to_numpy()) if i.is_valid else b"" for i in ids], pa.binary())

    return decode


def character_offsets(spark: SparkSession, ranks: bytes):
    """A function from token ids to the character at which each token starts.

    A token that begins inside a character gets that character's position, so
    several tokens of one split character share an offset.
    """
    shared = spark.sparkContext.broadcast(ranks)

    def starts(own: Codec, ids: np.ndarray) -> bytes:
        data = np.frombuffer(own.decode(ids), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        sizes = np.fromiter((len(own.token_bytes[i]) for i in ids.tolist()), np.int64, len(ids))
        return character[np.cumsum(sizes) - sizes].astype(np.int32).tobytes()

    @F.arrow_udf("array<int>")
    def offsets(ids: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return _large_lists([starts(own, i.values.to_numpy()) if i.is_valid else b"" for i in ids], pa.int32())

    return offsets


def to_text(data: Column) -> Column:
    """Decoded bytes as text. A character split at the end of a cut sequence
    becomes the replacement character."""
    return F.make_valid_utf8(data.cast("string"))
