"""Document quality by attention over passages.

A document is a bag of passages, and only the document has a label. Every
passage is encoded from its character classes and word repetition; gated
attention learns which passages decide, and the weighted passage
representation gives the score. So a document that turns to junk half-way is
judged by that half, not by the average.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from resaleflow.llm.labelled import training_documents

PASSAGE_WORDS = 128
# Passages of one document to learn from, spread evenly over it.
MOST_LEARNED = 64

# Character classes counted in a passage.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b".,;:", b"!?", b"#*$%&@^~", b"|<>{}[]\\/=_+", b"\"'()-")
_CLASS_OF = np.full(256, len(CLASSES), np.int64)
for _number, _members in enumerate(CLASSES):
    _CLASS_OF[list(_members)] = _number
FEATURES = len(CLASSES) + 1 + 5


def encode_passages(text: str) -> np.ndarray:
    """A row of features for each passage. Passages cover the whole text and
    have PASSAGE_WORDS words, the last one the rest, because word repetition
    depends on their length. A blank text is one passage of zeros."""
    found = text.split()
    rows = np.zeros((max(1, -(-len(found) // PASSAGE_WORDS)), FEATURES), np.float32)
    for row, at in zip(rows, range(0, len(found), PASSAGE_WORDS), strict=False):
        part = found[at : at + PASSAGE_WORDS]
        data = np.frombuffer(" ".join(part).encode("utf-8", "replace"), np.uint8)
        n = len(part)
        row[: len(CLASSES) + 1] = np.sqrt(np.bincount(_CLASS_OF[data], minlength=len(CLASSES) + 1) / len(data))
        row[len(CLASSES) + 1 :] = (
            1.0,
            len(set(part)) / n,
            sum(map(eq, part, part[1:])) / n,
            np.log(len(data) / n),
            np.log1p(n) / np.log1p(PASSAGE_WORDS),
        )
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Standardisation, passage encoder, gated attention and output weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (rows - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        logit = (t * g) @ w["attend"]
        sizes = np.diff(np.append(starts, len(rows)))
        weight = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        z = np.add.reduceat(h * weight[:, None], starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": weight, "z": z, "sizes": sizes, "p": _sigmoid(z @ w["out"] + w["out_bias"])}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        if not bags:
            return np.zeros(0)
        return self.forward(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))["p"]


def fit(bags: list[np.ndarray], labels: np.ndarray, units: int = 16, rounds: int = 400, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
    """Minimises the log loss of the bags' labels with Adam. Without labels of
    both kinds the model gives every document the same score."""
    rng = np.random.default_rng(0)
    shapes = {"encode": (FEATURES, units), "encode_bias": (units,), "content": (units, units), "gate": (units, units), "attend": (units,), "out": (units,), "out_bias": ()}
    weights = {k: rng.normal(0, 0.3, s) if len(s) > 0 and "bias" not in k else np.zeros(s) for k, s in shapes.items()}
    rows = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
    model = AttentionModel(rows.mean(0), rows.std(0) + 1e-3, weights)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    weights["out_bias"] = np.array(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        weights["out"] = np.zeros(units)
        return model
    starts = np.cumsum([0, *map(len, bags[:-1])])
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for n in range(1, rounds + 1):
        s, w = model.forward(rows, starts), weights
        miss = (s["p"] - labels) / len(labels)
        spread = np.repeat(miss, s["sizes"])
        pull = s["h"] @ w["out"]
        centre = np.repeat(s["z"] @ w["out"], s["sizes"])
        d_logit = spread * s["a"] * (pull - centre)
        d_t = d_logit[:, None] * w["attend"] * s["g"] * (1 - s["t"] ** 2)
        d_g = d_logit[:, None] * w["attend"] * s["t"] * s["g"] * (1 - s["g"])
        d_h = (spread * s["a"])[:, None] * w["out"] + d_t @ w["content"].T + d_g @ w["gate"].T
        d_in = d_h * (1 - s["h"] ** 2)
        slopes = {
            "encode": s["x"].T @ d_in, "encode_bias": d_in.sum(0), "content": s["h"].T @ d_t, "gate": s["h"].T @ d_g,
            "attend": (s["t"] * s["g"]).T @ d_logit, "out": s["z"].T @ miss, "out_bias": miss.sum(),
        }
        for k, slope in slopes.items():
            slope = slope + decay * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            w[k] = w[k] - rate * (first[k] / (1 - 0.9**n)) / (np.sqrt(second[k] / (1 - 0.999**n)) + 1e-8)
    return model


def spread(rows: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` of the rows, evenly spaced."""
    return rows if len(rows) <= most else rows[np.linspace(0, len(rows) - 1, most).astype(int)]


@F.arrow_udf(ArrayType(ArrayType(FloatType())))
def passages(texts: pa.Array) -> pa.Array:
    return pa.array([spread(encode_passages(t.as_py() or ""), MOST_LEARNED).tolist() for t in texts], pa.list_(pa.list_(pa.float32())))


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 6000) -> AttentionModel:
    """Learns from at most ``most_documents`` labelled documents; a document
    brings MOST_LEARNED rows of FEATURES numbers at most to the driver."""
    rows = training_documents(docs, labels, "quality", most_documents).select("doc_id", "label", passages("text").alias("rows")).orderBy("doc_id").toArrow()
    bags = [np.array(r, np.float32) for r in rows["rows"].to_pylist()]
    return fit(bags, np.array(rows["label"].to_pylist(), float))


def scorer(model: AttentionModel):
    """A function from a text column to the likelihood of good quality. Null
    and blank texts get the score of a blank passage."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score([encode_passages(t.as_py() or "") for t in texts]), pa.float64())

    return score
