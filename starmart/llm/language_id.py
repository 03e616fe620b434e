"""Language identification with a convolutional network over bytes.

A text is cut into windows of 256 bytes.  Filters two, three and four bytes wide slide over
each window; the highest response of every filter feeds a softmax over the languages, and a text
takes the language with the highest mean probability over all its windows.  Both training
and prediction are plain numpy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text_hashing import chunks, text_buffer

WINDOW = 256
WIDTHS = (4, 3, 2)
PLACES = WINDOW - max(WIDTHS) + 1
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights: a vector per byte, filters per width, and a linear layer over their maxima."""

    languages: list[str]
    filters: int = 16
    depth: int = 8
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        rng = np.random.default_rng(5)

        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.weights = {"bytes": draw(256, self.depth, scale=0.5), "out": draw(len(WIDTHS) * self.filters, len(self.languages), scale=0.1),
                        "bias": np.zeros(len(self.languages), np.float32)}
        for w in WIDTHS:
            self.weights[f"filter{w}"] = draw(w * self.depth, self.filters, scale=(w * self.depth) ** -0.5)

    def _spans(self, windows: np.ndarray, width: int) -> np.ndarray:
        seen = self.weights["bytes"][windows]
        return np.concatenate([seen[:, k:k + PLACES] for k in range(width)], axis=2)

    def _tables(self) -> list[np.ndarray]:
        """What each byte adds to the filters' responses, by its distance from where they start."""
        filters = {w: self.weights[f"filter{w}"].reshape(w, self.depth, self.filters) for w in WIDTHS}
        return [np.concatenate([self.weights["bytes"] @ filters[w][k] for w in WIDTHS if w > k], axis=1) for k in range(max(WIDTHS))]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each row of bytes."""
        tables = self._tables()
        peaks = np.empty((len(windows), tables[0].shape[1]), np.float32)
        for at in range(0, len(windows), 16):
            some = windows[at:at + 16]
            response = tables[0].take(some[:, :PLACES], axis=0)
            for k, table in enumerate(tables[1:], 1):
                response[:, :, :table.shape[1]] += table.take(some[:, k:k + PLACES], axis=0)
            response.max(axis=1, out=peaks[at:at + 16])
        score = np.maximum(peaks, 0) @ self.weights["out"] + self.weights["bias"]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01) -> None:
        """Minimise the cross-entropy of ``labels`` with Adam."""
        rng = np.random.default_rng(7)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                step += 1
                for name, slope in self._gradients(windows[some], labels[some]).items():
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.999 * second[name] + 0.001 * slope**2
                    self.weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        row, kept = np.arange(len(windows))[:, None], {}
        for w in WIDTHS:
            spans = self._spans(windows, w)
            response = spans @ self.weights[f"filter{w}"]
            peak = response.argmax(axis=1)
            kept[w] = spans[row, peak], peak, np.take_along_axis(response, peak[:, None], axis=1)[:, 0]
        hidden = np.maximum(np.concatenate([kept[w][2] for w in WIDTHS], axis=1), 0)
        score = hidden @ self.weights["out"] + self.weights["bias"]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        slope = score / score.sum(axis=1, keepdims=True)
        slope[np.arange(len(labels)), labels] -= 1
        slope /= len(labels)
        grads = {"out": hidden.T @ slope, "bias": slope.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (slope @ self.weights["out"].T) * (hidden > 0)
        for i, w in enumerate(WIDTHS):
            part = back[:, i * self.filters:(i + 1) * self.filters]
            spans, peak, _ = kept[w]
            grads[f"filter{w}"] = np.einsum("nfd,nf->df", spans, part)
            to_bytes = (part[:, :, None] * self.weights[f"filter{w}"].T).reshape(*part.shape, w, self.depth)
            for k in range(w):
                np.add.at(grads["bytes"], windows[row, peak + k], to_bytes[:, :, k])
        return grads


def windows_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every 256-byte window of the texts, the last of each padded with spaces, and its text's index."""
    data, offsets = text_buffer(column)
    size = np.diff(offsets)
    count = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), count)
    if not len(text):
        return np.zeros((0, WINDOW), np.uint8), text
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    left = size[text] - begin
    at = (offsets[text] + begin)[:, None] + np.arange(WINDOW)
    cut = data[np.minimum(at, len(data) - 1)]
    short = left < WINDOW
    cut[short] = np.where(np.arange(WINDOW) < left[short, None], cut[short], 32)
    return cut, text


def fit(labelled: DataFrame, per_language: int = 600, per_text: int = 4) -> ByteNetwork:
    """Train a network on (text, lang) rows: at most ``per_language`` different texts of each language.

    The sample is the texts with the smallest hashes, and of each of them ``per_text`` windows drawn from the
    whole text, so it is the same in every run.  Rows without a text or a language are left out.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", F.xxhash64("text").alias("hash"), "text")
    pick = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = rows.select("lang", "hash").distinct().withColumn("pick", pick).where(F.col("pick") <= per_language).drop("pick")

    def draw(batches):
        for batch in batches:
            for lo, hi in chunks(batch["text"]):
                part = batch.slice(lo, hi - lo)
                windows, text = windows_of(part["text"])
                first = np.searchsorted(text, np.arange(hi - lo + 1))
                drawn = [np.random.default_rng(abs(h)).permutation(n)[:per_text] for h, n in zip(part["hash"].to_pylist(), np.diff(first), strict=True)]
                place, row = np.concatenate(drawn), np.repeat(np.arange(hi - lo), [len(d) for d in drawn])
                yield pa.RecordBatch.from_arrays([
                    part["lang"].take(pa.array(row)), part["hash"].take(pa.array(row)), pa.array(place.astype(np.int32)),
                    pa.array([w.tobytes() for w in windows[first[row] + place]], pa.binary())], names=["lang", "hash", "place", "window"])

    drawn = rows.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "hash", "text").mapInArrow(draw, "lang string, hash long, place int, window binary")
    sample = drawn.distinct().orderBy("lang", "hash", "place").toArrow()
    lang = np.array(sample["lang"].to_pylist(), str)
    network = ByteNetwork(sorted(set(lang.tolist())))
    if len(network.languages) > 1:
        windows = np.frombuffer(b"".join(sample["window"].to_pylist()), np.uint8).reshape(-1, WINDOW)
        network.train(windows, np.searchsorted(network.languages, lang))
    return network


def predict(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    texts = docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def run(batches):
        known = shared.value
        for batch in batches:
            for lo, hi in chunks(batch["text"]):
                part = batch.slice(lo, hi - lo)
                windows, text = windows_of(part["text"])
                total = np.zeros((hi - lo, len(known.languages)))
                for at in range(0, len(windows) if known.languages else 0, 256):
                    np.add.at(total, text[at:at + 256], known.probabilities(windows[at:at + 256]))
                mean = total / np.maximum(np.bincount(text, minlength=hi - lo), 1)[:, None]
                best = mean.argmax(axis=1) if known.languages else np.zeros(hi - lo, int)
                told = part["_letters"].to_numpy(zero_copy_only=False) & bool(known.languages)
                names = [known.languages[b] if t else UNDETERMINED for b, t in zip(best, told, strict=True)]
                score = np.where(told, np.minimum(mean[np.arange(hi - lo), best], 1), 0.0) if known.languages else np.zeros(hi - lo)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in columns), pa.array(names, pa.string()), pa.array(score)], names=[*columns, "lang_pred", "score"])

    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(columns).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return texts.select(*columns, "_letters").mapInArrow(run, schema)
