"""Secrets in texts: known shapes, and strings that compression finds new.

Known shapes are assignments to names such as password or token, cloud access
keys and long hexadecimal strings. Besides, every long token that follows a
sensitive word is compressed with Zstandard after the text around it. The
compressor has a dictionary trained on names and paths of common identifiers,
so it knows both the words and how often letters occur in them. A token that
adds nearly as many bytes as random characters of its own encoding would is
reported as ``novel``. A key that is wrapped over several lines is reported
line by line, down to its short last one.
"""

from __future__ import annotations

import random
import re
import string
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_HINTS = ("passw", "secret", "token", "api_key", "apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

SENSITIVE_WORDS = "authorization|auth|bearer|credential|private|passphrase|pwd|key|secret|token|password|signature|session|cookie"
# As words of their own or parts of names such as apiKey, but not in turkey.
SENSITIVE = re.compile(
    rf"(?<![A-Za-z])(?:{SENSITIVE_WORDS})s?(?![a-z])|(?:{'|'.join(w.title() for w in SENSITIVE_WORDS.split('|'))})s?(?![a-z])|(?<![A-Z])(?:{SENSITIVE_WORDS.upper()})S?(?![A-Z])"
)
# What may stand between the lines of a wrapped key, in plain or quoted text.
BREAK = r"""(?:\\[nr]|\s\+\s|[\s"'\\,>|#*])+"""
BETWEEN = re.compile(BREAK)
LAST_LINE = re.compile(BREAK + r"([A-Za-z0-9+/_=]{1,19})(?![A-Za-z0-9+/_=.-])")
KEY_END = re.compile(BREAK + "-----END")
LINE_END = re.compile(r"""["',]*[\x20\t]*(?:[\r\n\\]|\Z)""")
PLAIN_WORD = re.compile("[A-Za-z]?[a-z]*|[0-9]+")
# Words that code and configuration put next to or inside names.
IDENTIFIERS = (
    "access account address admin application authorization backend base64 bearer bucket cache certificate client "
    "cluster config configuration connection container content controller cookie credential credentials database default "
    "deployment description development directory disable document domain download element enable encryption endpoint environment event "
    "example exception execute export experimental expires extension factory feature filename flag filter format function gateway generate handler "
    "header hostname identifier image import index initialize instance interface internal javascript language library listener "
    "location manager message metadata method middleware migration module namespace network notification number object option "
    "organization package parameter parent password pattern permission placeholder platform position prefix primary private "
    "process production profile project properties protocol provider public python query record redirect reference region "
    "register registry release repository request resource response result return schedule schema script search secret "
    "security select sequence server service session settings signature source staging static status storage string "
    "subscription system table target template temporary timeout timestamp token transaction transform undefined update upload "
    "username validate value variable version virtual webhook window workflow workspace"
)


# Encodings of random bytes, the narrowest first. All but the last need a
# digit, as long words do not have one.
ENCODINGS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters + "+/",
)


@lru_cache(1024)
def random_like(encoding: str, length: int, number: int) -> str:
    return "".join(random.Random(3 * length + number).choices(encoding, k=length))


def encoding_of(candidate: str) -> str:
    """The narrowest encoding that has all characters of the candidate."""
    used = set(candidate.rstrip("="))
    if used.isdisjoint(string.digits):
        return ENCODINGS[-1]
    return next((e for e in ENCODINGS if used <= set(e)), ENCODINGS[-1])


@lru_cache(4)
def compressor(identifiers: str) -> zstandard.ZstdCompressor:
    """A compressor that knows names, paths and phrases made of the identifiers."""
    rng, words, samples = random.Random(1), identifiers.split(), []
    for _ in range(500):
        w = rng.choices(words, k=rng.randrange(2, 6))
        title = [x.title() for x in w]
        dated = [*w[:-1], str(rng.randrange(1990, 2040)), w[-1]]
        samples += ["".join(title), w[0] + "".join(title[1:]), "_".join(w), "_".join(w).upper(), "_".join(reversed(w)).upper(), "-".join(w), "/" + "/".join(w), "".join(w), "/".join(dated)]
    known = zstandard.train_dictionary(8192, [s.encode() for s in samples], level=19)
    return zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)


def novelty(candidate: str, around: str, identifiers: str = IDENTIFIERS) -> float:
    """Compressed bytes that the candidate adds to the surrounding text, as a
    share of what random characters of its encoding and length add on average."""
    press, encoding = compressor(identifiers), encoding_of(candidate)
    others = [random_like(encoding, len(candidate), number) for number in range(3)]
    alone, added, *most = (len(press.compress((around + t).encode("utf-8", "replace"))) for t in ("", candidate, *others))
    return (added - alone) / max(1.0, sum(most) / len(most) - alone)


def last_line(text: str, end: int, wrapped: bool) -> tuple[int, int] | None:
    """The short line after a secret that ends at ``end``, if it belongs to
    it: the key's end mark follows, or lines of equal length came before and
    it is neither a plain word nor a number."""
    m = LAST_LINE.match(text, end)
    if m and (KEY_END.match(text, m.end()) or (wrapped and LINE_END.match(text, m.end()) and not PLAIN_WORD.fullmatch(m[1]))):
        return m.span(1)
    return None


@lru_cache(4)
def long_token(shortest: int) -> re.Pattern:
    return re.compile(rf"[A-Za-z0-9+/_=-]{{{shortest},}}")


def spans_of(text: str, context: int, least_novelty: float, identifiers: str, shortest: int = 20) -> list[tuple[int, str, int, int]]:
    """(start, kind, end, start of the secret itself), in order."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    known = sorted(found)
    # The end of the last secret, and the length of its last line.
    at = reported = width = 0
    for m in long_token(shortest).finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][2] <= start:
            reported = max(reported, known[at][2])
            at += 1
        follows = reported > 0 and BETWEEN.fullmatch(text, reported, start) is not None
        if at < len(known) and known[at][0] < end:
            reported, width = max(end, known[at][2]), known[at][2] - known[at][3]
            continue
        if not follows and not SENSITIVE.search(text, max(0, start - 40), start):
            continue
        around = (text[max(0, start - context) : start] + text[end : end + context]).replace(m[0], "")
        if novelty(m[0], around, identifiers) >= least_novelty:
            found.append((start, 3, end, start))
            wrapped = follows and width == end - start
            reported, width = end, end - start
            if rest := last_line(text, reported, wrapped):
                found.append((rest[0], 3, rest[1], rest[0]))
                # The key ends here; what follows needs a sensitive word again.
                reported = 0
    return [(start, KINDS[kind], end, secret) for start, kind, end, secret in sorted(found)]


def secrets(context: int = 500, least_novelty: float = 0.83, identifiers: str = IDENTIFIERS, shortest: int = 20):
    """A function from a text column to its secrets: an array of ``kind``,
    ``start``, ``end`` (after the last character) and ``secret_start``, where
    the secret itself begins, by start and then in the order of KINDS.

    ``context`` is the number of characters on either side that a candidate is
    compared with, and ``shortest`` the least length of a candidate: shorter
    tokens are only found by their shape. Null and empty texts have no secrets,
    and an empty table stays empty. Each row is judged alone, so repeated rows
    get the same secrets. Texts of any length are scanned whole.
    """

    @F.arrow_udf("array<struct<start:int,kind:string,end:int,secret_start:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("secret_start", pa.int32())]))
        rows = (spans_of(t.as_py() or "", context, least_novelty, identifiers, shortest) for t in texts)
        return pa.array([[dict(zip(("start", "kind", "end", "secret_start"), s, strict=True)) for s in r] for r in rows], kind)

    return scan


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with each secret replaced by ``mark``; overlapping secrets
    become one mark."""

    def keep(state: Column, span: Column) -> Column:
        clear = F.greatest(span["secret_start"] - state["at"], F.lit(0))
        fresh = span["end"] > state["at"]
        piece = F.concat(F.substr(text, state["at"] + 1, clear), F.when((clear > 0) | (state["at"] == 0), F.lit(mark)).otherwise(F.lit("")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(state["out"], F.array(piece))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    whole = F.aggregate(found, start, keep, lambda s: F.concat(F.array_join(s["out"], ""), F.substr(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, whole).otherwise(text)


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known shape, the digest of
    their spans, all spans, each as kind:start:end, and the number of novel ones."""
    base = F.filter("found", lambda s: s["kind"] != "novel")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return docs.select("doc_id", secrets()(F.col("text")).alias("found")).select(
        "doc_id", *counts[:-1], F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"), counts[-1]
    )
