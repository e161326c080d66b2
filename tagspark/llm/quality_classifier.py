"""A text quality classifier: a factorisation machine over words, structure and metadata.

Each document becomes a sparse vector of hashed words (weight log(1 + count), scaled to unit
length), one active bin per structure statistic, and one per metadata column. The model adds to
a linear score the interactions of all pairs of features, each through the product of two short
vectors. The sum over all pairs of one document is half of (square of the sum) minus (sum of the
squares), so a score costs time linear in the document's features.

A null text counts as empty. An empty text is scored by its structure alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.llm import textbytes as tb
from tagspark.llm.samples import bounded_sample

WORD_BUCKETS = 1 << 15
BINS = 16
#: Structure statistics, each a share in [0, 1] or a logarithm, cut into ``BINS`` bins.
STATISTICS = ("words", "word_length", "distinct_words", "commonest_word", "letters", "digits", "upper", "symbols", "pipes", "stops", "line_length", "non_ascii")
METADATA_BUCKETS = 1 << 10
FEATURES = WORD_BUCKETS + BINS * len(STATISTICS) + METADATA_BUCKETS

_CLASSES = {
    "letters": [(65, 90), (97, 122), (128, 255)],
    "digits": [(48, 57)],
    "upper": [(65, 90)],
    "symbols": [(33, 43), (47, 47), (58, 64), (91, 96), (123, 126)],
    "pipes": [(124, 124)],
    "stops": [(46, 46)],
    "lines": [(10, 10)],
    "non_ascii": [(192, 255)],
}


@dataclass
class Features:
    """Sparse rows: row i has ``index[offsets[i]:offsets[i + 1]]`` with the same slice of ``value``."""

    index: np.ndarray
    value: np.ndarray
    offsets: np.ndarray


def _shares(block: tb.Block) -> dict[str, np.ndarray]:
    out = {}
    for name, ranges in _CLASSES.items():
        table = np.zeros(256, np.uint8)
        for first, last in ranges:
            table[first : last + 1] = 1
        sums = np.zeros(len(block.data) + 1, np.int64)
        np.cumsum(table[block.data], out=sums[1:])
        out[name] = sums[block.ends] - sums[block.starts]
    return out


def block_features(block: tb.Block, metadata: list[np.ndarray]) -> Features:
    """Features of a block's rows. ``metadata``: per column the bucket of each row, -1 for null."""
    rows = len(block)
    found = tb.words(block)
    bucket = (found.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    keys, counts = np.unique(found.row * WORD_BUCKETS + bucket, return_counts=True)
    row, bucket = keys // WORD_BUCKETS, keys % WORD_BUCKETS
    value = np.log1p(counts)
    norm = np.sqrt(np.bincount(row, value * value, minlength=rows))
    value = value / norm[row]

    n_words = np.bincount(found.row, minlength=rows)
    n_distinct = np.bincount(row, minlength=rows)
    commonest = np.zeros(rows, np.int64)
    np.maximum.at(commonest, row, counts)
    size, some = np.maximum(block.ends - block.starts, 1), np.maximum(n_words, 1)
    has = _shares(block)
    log_bin = lambda x: np.log2(1 + x) / 16
    statistics = {
        "words": log_bin(n_words),
        "word_length": np.bincount(found.row, found.ends - found.starts, minlength=rows) / some / 16,
        "distinct_words": n_distinct / some,
        "commonest_word": commonest / some,
        "line_length": log_bin(size / (1 + has["lines"])),
        "symbols": np.sqrt(has["symbols"] / size),
        "pipes": np.sqrt(has["pipes"] / size),
        "stops": np.sqrt(has["stops"] / size),
        "digits": np.sqrt(has["digits"] / size),
        "upper": np.sqrt(has["upper"] / size),
        "letters": has["letters"] / size,
        "non_ascii": np.sqrt(has["non_ascii"] / size),
    }
    index, values, rows_of = [bucket], [value], [row]
    weight = 1 / np.sqrt(len(STATISTICS))
    for k, name in enumerate(STATISTICS):
        index.append(WORD_BUCKETS + k * BINS + np.clip(statistics[name] * BINS, 0, BINS - 1).astype(np.int64))
        values.append(np.full(rows, weight))
        rows_of.append(np.arange(rows))
    for column in metadata:
        known = np.flatnonzero(column >= 0)
        index.append(FEATURES - METADATA_BUCKETS + column[known])
        values.append(np.full(len(known), weight))
        rows_of.append(known)
    rows_of = np.concatenate(rows_of)
    order = np.argsort(rows_of, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows_of, minlength=rows))])
    return Features(np.concatenate(index)[order], np.concatenate(values)[order].astype(np.float32), offsets)


def _metadata_columns(metadata: list[str]) -> list[Column]:
    return [
        F.when(F.col(c).isNotNull(), F.pmod(F.xxhash64(F.lit(c), F.col(c).cast("string")), F.lit(METADATA_BUCKETS))).otherwise(-1).cast("int")
        for c in metadata
    ]


@dataclass
class FactorisationMachine:
    """Score = bias + sum(w x) + sum over pairs of <v_i, v_j> x_i x_j, through a logistic curve."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _parts(self, rows: Features) -> tuple[np.ndarray, np.ndarray]:
        scaled = self.factors[rows.index] * rows.value[:, None]
        sums = np.add.reduceat(scaled, rows.offsets[:-1], axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(1), rows.offsets[:-1])
        linear = np.add.reduceat(self.weights[rows.index] * rows.value, rows.offsets[:-1])
        return self.bias + linear + 0.5 * ((sums * sums).sum(1) - squares), sums

    def scores(self, rows: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._parts(rows)[0], -30, 30)))


def train(rows: Features, labels: np.ndarray, rank: int = 8, steps: int = 400, batch: int = 256, rate: float = 0.05, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss, in ``steps`` batches at least and 12 passes at least.

    Without labels of both kinds every score is 0.5."""
    random = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(FEATURES, np.float32), (random.standard_normal((FEATURES, rank)) * 0.01).astype(np.float32))
    if len(labels) == 0 or labels.min() == labels.max():
        return FactorisationMachine(0.0, model.weights, np.zeros_like(model.factors))
    seen_w, seen_v, seen_b = np.full(FEATURES, 1e-3), np.full((FEATURES, rank), 1e-3), 1e-3
    for _ in range(max(12, -(-steps * batch // len(labels)))):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            sizes = (rows.offsets[1:] - rows.offsets[:-1])[chosen]
            take = np.repeat(rows.offsets[chosen] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
            part = Features(rows.index[take], rows.value[take], np.concatenate([[0], np.cumsum(sizes)]))
            raw, sums = model._parts(part)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
            each = np.repeat(error, sizes) * part.value
            used, where = np.unique(part.index, return_inverse=True)
            grad_w = np.bincount(where, each, len(used)) + decay * model.weights[used]
            toward = np.repeat(sums, sizes, axis=0) - model.factors[part.index] * part.value[:, None]
            grad_v = np.stack([np.bincount(where, each * toward[:, k], len(used)) for k in range(rank)], 1) + decay * model.factors[used]
            seen_w[used] += grad_w**2
            seen_v[used] += grad_v**2
            seen_b += error.sum() ** 2
            model.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            model.factors[used] -= rate * grad_v / np.sqrt(seen_v[used])
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
    return model


def fit(labelled: DataFrame, text: str, label: str, metadata: list[str] | None = None, key: str = "doc_id", most_rows: int = 8000) -> FactorisationMachine:
    """Learn from ``labelled`` rows (label 1: good, 0: poor; null: left out).

    At most about ``most_rows`` rows are used, chosen by a hash of ``key``; their features, not
    their texts, come to Spark's driver, which therefore holds a few hundred MB at most."""
    metadata = metadata or []
    sample = bounded_sample(labelled.where(F.col(label).isNotNull()), key, most_rows)

    def encode(text: pa.Array, *columns: pa.Array) -> pa.Array:
        index, value = [], []
        buckets = [c.to_numpy(zero_copy_only=False) for c in columns]
        for block in tb.blocks(text):
            at = slice(block.first_row, block.first_row + len(block))
            rows = block_features(block, [b[at] for b in buckets])
            index += np.split(rows.index.astype(np.int32), rows.offsets[1:-1])
            value += np.split(rows.value, rows.offsets[1:-1])
        return pa.StructArray.from_arrays([pa.array(index, pa.list_(pa.int32())), pa.array(value, pa.list_(pa.float32()))], ["index", "value"])

    encoded = F.arrow_udf(encode, "index array<int>, value array<float>")
    table = sample.select(encoded(F.col(text), *_metadata_columns(metadata)).alias("x"), F.col(label).cast("int").alias("y")).toArrow()
    if table.num_rows == 0:
        return train(Features(np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(1, np.int64)), np.zeros(0))
    x = table.column("x").combine_chunks()
    if isinstance(x, pa.ChunkedArray):
        x = pa.concat_arrays(x.chunks)
    index, value = x.field("index"), x.field("value")
    offsets = np.concatenate([[0], np.cumsum(index.value_lengths().to_numpy())])
    return train(Features(index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy(), offsets), table.column("y").to_numpy())


def quality_score(model: FactorisationMachine, text: str, metadata: list[str] | None = None) -> Column:
    """A column with the model's score of each row, 0 to 1; the whole text counts."""

    def score(text: pa.Array, *columns: pa.Array) -> pa.Array:
        buckets = [c.to_numpy(zero_copy_only=False) for c in columns]
        out = np.zeros(len(text))
        for block in tb.blocks(text):
            at = slice(block.first_row, block.first_row + len(block))
            out[at] = model.scores(block_features(block, [b[at] for b in buckets]))
        return pa.array(out)

    return F.arrow_udf(score, "double")(F.col(text), *_metadata_columns(metadata or []))
