"""Language identification by a convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. Filters two and four bytes wide slide over each
window; each filter keeps its largest response (max pooling), and a softmax layer turns the
pooled responses into language probabilities. A document's prediction is the mean of its
windows' log-probabilities, weighted by their bytes, so the whole text counts.

A filter over bytes is a sum of one table entry per position. Entries of neighbouring bytes are
added up once into tables by byte pair, which leaves one lookup for width two and two for four.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagspark.llm import textbytes as tb

WINDOW = 256
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``wide[w][j]``: per byte value the response of each filter of width w at position j."""

    languages: list[str]
    wide: dict[int, np.ndarray]
    biases: np.ndarray
    dense: np.ndarray
    offset: np.ndarray


def windows(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's rows in windows padded with zeros, the row of each window, and its bytes."""
    sizes = block.ends - block.starts
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(block)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = block.starts[row] + nth * WINDOW
    length = np.minimum(block.ends[row] - start, WINDOW)
    at = start[:, None] + np.arange(WINDOW)
    data = block.data[np.minimum(at, max(len(block.data) - 1, 0))] if len(row) else np.zeros((0, WINDOW), np.uint8)
    return np.where(np.arange(WINDOW) < length[:, None], data, 0), row, length


def _responses(x: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Responses of filters at every position where they fit: (windows, positions, filters)."""
    width = len(tables)
    return sum(tables[j][x[:, j : x.shape[1] - width + 1 + j]] for j in range(width))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(x: np.ndarray, y: np.ndarray, languages: list[str], filters: int = 16, steps: int = 400, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
    """Fit on padded windows ``x`` with language numbers ``y`` by Adam on the cross-entropy."""
    random = np.random.default_rng(11)
    widths = (2, 4)
    p = {w: (random.standard_normal((w, 256, filters)) * 0.3).astype(np.float32) for w in widths}
    p["b"] = np.zeros(filters * len(widths), np.float32)
    p["d"] = (random.standard_normal((filters * len(widths), len(languages))) * 0.1).astype(np.float32)
    p["o"] = np.zeros(len(languages), np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(x) else 1):
        rows = random.integers(0, len(x), batch)
        part, pooled, where = x[rows], [], []
        for w in widths:
            r = _responses(part, p[w])
            where.append(r.argmax(1))
            pooled.append(np.take_along_axis(r, where[-1][:, None], 1)[:, 0])
        hidden = np.concatenate(pooled, 1) + p["b"]
        active = np.maximum(hidden, 0)
        error = _softmax(active @ p["d"] + p["o"])
        error[np.arange(batch), y[rows]] -= 1
        error /= batch
        back = (error @ p["d"].T) * (hidden > 0)
        grad = {"d": active.T @ error, "o": error.sum(0), "b": back.sum(0)}
        for k, w in enumerate(widths):
            grad[w] = np.zeros_like(p[w])
            own = back[:, k * filters : (k + 1) * filters]
            for j in range(w):
                byte = part[np.arange(batch)[:, None], where[k] + j]
                np.add.at(grad[w][j], (byte, np.arange(filters)[None]), own)
        for k in p:
            mean[k] = 0.9 * mean[k] + 0.1 * grad[k]
            square[k] = 0.999 * square[k] + 0.001 * grad[k] ** 2
            p[k] = (p[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-7)).astype(np.float32)
    return ByteNetwork(languages, {w: p[w] for w in widths}, p["b"], p["d"], p["o"])


def fit(labelled: DataFrame, text: str, language: str, key: str = "doc_id", per_language: int = 500, windows_each: int = 8) -> ByteNetwork:
    """Learn from rows with a known language and a text.

    At most ``per_language`` rows of each language are used, chosen by a hash of ``key``, and
    ``windows_each`` evenly spaced windows of each. Only those windows reach Spark's driver."""
    known = labelled.where(F.col(language).isNotNull() & (F.length(text) > 0))
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("key"), "key")
    ids = known.select(F.col(language).alias("language"), F.col(key).alias("key")).withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= per_language)
    chosen = known.join(ids.select(F.col("key").alias(key)).distinct(), key).select(F.col(language).alias("language"), F.col(text).alias("text"))

    def cut(text: pa.Array) -> pa.Array:
        out = []
        for block in tb.blocks(text):
            x, row, _ = windows(block)
            first, last = np.searchsorted(row, np.arange(len(block))), np.searchsorted(row, np.arange(len(block)), "right")
            for a, b in zip(first, last):
                out.append([x[k].tobytes() for k in np.unique(np.linspace(a, b - 1, windows_each).astype(int))] if b > a else [])
        return pa.array(out, pa.list_(pa.binary()))

    table = chosen.select("language", F.explode(F.arrow_udf(cut, "array<binary>")("text")).alias("x")).toArrow()
    names = table.column("language").to_pylist()
    languages = sorted(set(names))
    number = {name: k for k, name in enumerate(languages)}
    x = np.frombuffer(b"".join(table.column("x").to_pylist()), np.uint8).reshape(-1, WINDOW)
    return train(x, np.array([number[n] for n in names], np.int64), languages)


def predict_language(model: ByteNetwork, text: str) -> Column:
    """A column ``struct<lang, score>``: the likeliest learned language and its probability.

    A text that is null or has no letter gives ``und`` with score 0, as does a model that has
    learned no language."""
    two, four = model.wide[2], model.wide[4]
    pair = lambda a, b: (a[:, None] + b[None]).reshape(65536, -1)
    of_two, of_four, of_four_later = pair(two[0], two[1]), pair(four[0], four[1]), pair(four[2], four[3])

    def predict(text: pa.Array, has_letter: pa.Array) -> pa.Array:
        best, score = np.zeros(len(text), np.int64), np.zeros(len(text))
        for block in tb.blocks(text, 1 << 18):
            x, row, length = windows(block)
            total = np.zeros((len(block), len(model.languages)))
            for at in range(0, len(x), 256):
                part = x[at : at + 256].astype(np.uint16)
                pairs = part[:, :-1] << 8 | part[:, 1:]
                pooled = np.concatenate([of_two[pairs].max(1), (of_four[pairs[:, :-2]] + of_four_later[pairs[:, 2:]]).max(1)], 1)
                p = _softmax(np.maximum(pooled + model.biases, 0) @ model.dense + model.offset)
                np.add.at(total, row[at : at + 256], np.log(p + 1e-9) * length[at : at + 256, None])
            p = _softmax(total / np.maximum(block.ends - block.starts, 1)[:, None])
            at = slice(block.first_row, block.first_row + len(block))
            best[at], score[at] = p.argmax(1), p.max(1)
        known = has_letter.fill_null(False).to_numpy(zero_copy_only=False)
        names = np.array(model.languages, object)[best]
        return pa.StructArray.from_arrays([pa.array(np.where(known, names, UNKNOWN), pa.string()), pa.array(np.where(known, score, 0.0))], ["lang", "score"])

    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.arrow_udf(predict, "lang string, score double")(F.col(text), F.col(text).rlike(r"\p{L}"))
