"""Text probabilities by an interpolated modified Kneser-Ney model of token pairs.

Spark counts every pair of neighbouring tokens. Tasks first merge the pairs of their own texts and
pass them on in packed arrays, dealt out by ranges of a 64-bit key; a reducer merges a range, sorts
it and writes it as one file: the keys, then their counts. How often words occur, what comes before
and after them, follows from the merged pairs and goes into further files of the same kind. Workers
map these files into memory and look texts up by binary search, so a model may be larger than memory.

The key of a pair begins with its first word, whose pairs thus meet in one range. Pairs of the most
common words are spread over all ranges instead. Nothing is pruned: the model grows with the texts.
"""

from __future__ import annotations

import os
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.llm import textbytes as tb
from tagspark.sources.state import new_state_path, write_state

#: Text per file of the model, in bytes; and tokens that a task merges before passing them on.
PART_BYTES, CHUNK_TOKENS = 4 << 20, 500_000
#: Texts that show which words are common, and how many words count as such at most.
SAMPLE_TEXTS, MOST_COMMON = 5_000, 10_000
_START, _END = np.uint64(1), np.uint64(2)
_WORD_BITS = np.uint64(0xFFFFFFF000000000)
_SCORES = "n_tokens bigint, n_known bigint, base_score double, score double"


def _tokens(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a block's rows, each row closed by an end token; what is before each; and its row."""
    found = tb.words(block)
    row = np.arange(len(block))
    ends = np.searchsorted(found.row, row, "right") + row
    token = np.full(len(found.row) + len(block), _END)
    inside = np.ones(len(token), bool)
    inside[ends] = False
    token[inside] = found.hashes
    before = np.append(_START, token[:-1])
    before[before == _END] = _START
    rows = np.empty(len(token), np.int64)
    rows[inside], rows[ends] = found.row, row
    return token, before, rows


def _pair_keys(before: np.ndarray, token: np.ndarray, common: np.ndarray) -> np.ndarray:
    pair = tb.mix(before * np.uint64(0x9E3779B97F4A7C15) + token)
    place = np.minimum(np.searchsorted(common, before), len(common) - 1)
    return np.where(common[place] == before, pair, (before & _WORD_BITS) | (pair >> np.uint64(28)))


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which of equal ranges a key lies in."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _merge(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, byte by byte of equal weight, as such compress well."""
    return np.stack([c.astype(np.uint64) for c in columns]).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes()


def _unpack(parts: list[bytes], columns: int) -> np.ndarray:
    whole = [np.frombuffer(p, np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1).copy().view(np.uint64)[..., 0] for p in parts]
    return np.concatenate(whole, 1)


def _file_path(folder: str) -> str:
    if re.match(r"\w+://?", folder) and not folder.startswith("file:"):
        raise ValueError(f"a model is mapped into memory: mount {folder} and name it by its file path in spark.checkpoint.dir")
    return re.sub("^file:/+", "/", folder)


def _write_file(folder: str, *columns: np.ndarray) -> str:
    """Write columns one after the other; the name is new, so a task that runs twice spoils nothing."""
    os.makedirs(folder, exist_ok=True)
    name = f"{folder}/{uuid.uuid4().hex}"
    with open(name, "xb") as file:
        for column in columns:
            file.write(np.ascontiguousarray(column))
    return name


@lru_cache(4096)
def _mapped(name: str, *kinds: str) -> list[np.ndarray]:
    size = os.path.getsize(name) // sum(np.dtype(k).itemsize for k in kinds)
    starts = np.cumsum([0, *(np.dtype(k).itemsize * size for k in kinds)])
    return [np.memmap(name, k, "r", int(at), (size,)) for k, at in zip(kinds, starts)]


def _look_up(keys: np.ndarray, files: dict[int, str], parts: int, *kinds: str) -> list[np.ndarray]:
    """Values of each key in sorted files of (key, values), 0 where it is missing."""
    wanted, back = np.unique(keys, return_inverse=True)
    found = [np.zeros(len(wanted), k) for k in kinds]
    part = _part(wanted, parts)
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist() + [len(wanted)] if len(wanted) else [0]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if (name := files.get(int(part[a]))) is None:
            continue
        known, *values = _mapped(name, "u8", *kinds)
        at = np.minimum(np.searchsorted(known, wanted[a:b]), len(known) - 1)
        hit = known[at] == wanted[a:b]
        for out, value in zip(found, values):
            out[a:b][hit] = value[at[hit]]
    return [out[back] for out in found]


def _discounts(of_count: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more; ``of_count``: how many counts are 1 to 4."""
    if min(of_count) == 0:
        return np.array([0, 0.5, 1, 1.5])
    y = of_count[0] / (of_count[0] + 2 * of_count[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * of_count[k] / of_count[k - 1], 0, k) for k in (1, 2, 3))])


@dataclass
class LanguageModel:
    """Files of pairs and of words by part, and totals: tokens, distinct tokens and distinct pairs."""

    pair_files: dict[int, str]
    word_files: dict[int, str]
    parts: int
    common: np.ndarray
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray

    def score(self, text: pa.Array) -> pa.Array:
        """Tokens, known tokens and log10 probabilities of texts: by single tokens, and by the model."""
        out = []
        for block in tb.blocks(text):
            token, before, row = _tokens(block)
            (count,) = _look_up(_pair_keys(before, token, self.common), self.pair_files, self.parts, "u4")
            ends = np.array([_END, _START])
            single, contexts, mass = _look_up(np.append(token, ends), self.word_files, self.parts, "i8", "i8", "f8")
            documents, start_mass = single[-2], mass[-1]
            single, contexts, mass = single[:-2], contexts[:-2], mass[:-2]
            # A word that is followed by anything has that as often as it occurs.
            at_start = before == _START
            followed = np.where(at_start, documents, np.append(0, single[:-1]))
            left = np.where(at_start, start_mass, np.append(0.0, mass[:-1]))
            unseen = self.word_discounts[0] if self.pairs else 1.0
            lower = np.maximum(contexts - self._off(contexts, self.word_discounts[1:]), 0) / max(self.pairs, 1) + unseen / (self.vocabulary + 1)
            known = followed > 0
            held = np.maximum(followed, 1)
            chance = np.where(known, (count - self._off(count, self.pair_discounts)) / held + left / held * lower, lower)
            plain = np.log10((single + 1) / (self.tokens + self.vocabulary + 1))
            add = lambda x: np.bincount(row, x, len(block))
            out.append((np.bincount(row, minlength=len(block)), np.bincount(row[single > 0], minlength=len(block)), add(plain), add(np.log10(chance))))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in _SCORES.split(", ")])

    @staticmethod
    def _off(count: np.ndarray, discounts: np.ndarray) -> np.ndarray:
        return discounts[np.minimum(count, 3).astype(np.int64)]


def _common_words(texts: DataFrame, rows: int, parts: int) -> np.ndarray:
    """Hashes of the most common words, sorted. They decide where pairs are kept, not what counts."""
    some = texts.sample(min(1.0, SAMPLE_TEXTS / max(rows, 1)), seed=11)
    word = F.explode(F.split(F.translate("text", string.ascii_uppercase, string.ascii_lowercase), r"[ \t-\r]+")).alias("word")
    top = some.select(word).where("word <> ''").groupBy("word").count().orderBy(F.desc("count")).limit(min(parts, MOST_COMMON)).toArrow()
    hashes = [tb.words(block).hashes for block in tb.blocks(top["word"])]
    return np.unique(np.concatenate([np.array([_START]), *hashes]))


def fit(texts: DataFrame, text: str) -> LanguageModel:
    """Learn from all rows of ``texts``; a null text is empty and still has an end.

    Words lie between white space, with A-Z lowered."""
    spark = texts.sparkSession
    texts = texts.select(F.col(text).alias("text"))
    folder = _file_path(new_state_path(spark, "language-model"))
    rows, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(1, -(-size // PART_BYTES))
    common = _common_words(texts, rows, parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0
        for batch in batches:
            for block in tb.blocks(batch["text"]):
                token, before, _ = _tokens(block)
                held.append(np.stack([before, token]))
                tokens += len(token)
                if tokens >= CHUNK_TOKENS:
                    yield passed_on(held)
                    held, tokens = [], 0
        if held:
            yield passed_on(held)

    def passed_on(held: list[np.ndarray]) -> pa.RecordBatch:
        before, token = np.concatenate(held, 1)
        held.clear()
        keys = _pair_keys(before, token, common)
        order = np.argsort(keys)
        keys, before, token = keys[order], before[order], token[order]
        first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (before[1:] != before[:-1]) | (token[1:] != token[:-1])))
        times = np.diff(np.append(first, len(keys)))
        keys, before, token = keys[first], before[first], token[first]
        part = _part(keys, parts)
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist() + [len(keys)]
        words, pairs = [], []
        for a, b in zip(cuts[:-1], cuts[1:]):
            run = np.flatnonzero(np.append(True, before[a + 1 : b] != before[a : b - 1]))
            words.append(_pack(before[a:b][run], np.diff(np.append(run, b - a))))
            pairs.append(_pack(token[a:b], times[a:b]))
        return pa.record_batch([pa.array(part[cuts[:-1]].astype(np.int64)), pa.array(words, pa.binary()), pa.array(pairs, pa.binary())], ["part", "words", "pairs"])

    def merge_pairs(table: pa.Table) -> pa.Table:
        before, runs = _unpack(table["words"].to_pylist(), 2)
        token, times = _unpack(table["pairs"].to_pylist(), 2)
        before = np.repeat(before, runs.astype(np.int64))
        keys = _pair_keys(before, token, common)
        order = np.argsort(keys)
        keys, before, token = keys[order], before[order], token[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        times = np.add.reduceat(times[order], first).astype(np.int64)
        keys, before, token = keys[first], before[first], token[first]
        name = _write_file(folder, keys, np.minimum(times, (1 << 32) - 1).astype(np.uint32))
        one = np.ones(len(keys), np.int64)
        zero = 0 * one
        word, *sums = _merge(np.concatenate([token, before]), *(np.concatenate(pair) for pair in ((times, zero), (one, zero), (zero, times == 1), (zero, times == 2), (zero, times > 2))))
        part = _part(word, parts)
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist() + [len(word)]
        packed = [None, *(_pack(word[a:b], *(s[a:b] for s in sums)) for a, b in zip(cuts[:-1], cuts[1:]))]
        of_count = np.bincount(np.minimum(times, 5), minlength=6)[1:5].tolist()
        rest = [None] * (len(packed) - 1)
        return pa.table({"part": [table["part"][0].as_py(), *part[cuts[:-1]].tolist()], "file": pa.array([name, *rest], pa.string()), "size": pa.array([len(keys), *rest], pa.int64()),
                         "of_count": pa.array([of_count, *rest], pa.list_(pa.int64())), "words": pa.array(packed, pa.binary())})

    counted = texts.mapInArrow(count, "part bigint, words binary, pairs binary")
    merged = write_state(counted.groupBy("part").applyInArrow(merge_pairs, "part bigint, file string, size bigint, of_count array<bigint>, words binary"), "pair-counts")
    # A row per part.
    pair_files = merged.where("file IS NOT NULL").select("part", "file", "size", "of_count").collect()
    pair_discounts = _discounts([sum(f.of_count[k] for f in pair_files) for k in range(4)])

    def merge_words(table: pa.Table) -> pa.Table:
        word, times, contexts, *after = _merge(*_unpack(table["words"].to_pylist(), 6))
        mass = sum(d * n for d, n in zip(pair_discounts[1:], after))
        name = _write_file(folder, word, times.astype(np.int64), contexts.astype(np.int64), mass.astype(np.float64))
        of_count = np.bincount(np.minimum(contexts, 5).astype(np.int64), minlength=6)[1:5].tolist()
        more = int((contexts > 2).sum())
        return pa.table({"part": [table["part"][0].as_py()], "file": [name], "tokens": [int(times.sum())], "vocabulary": [int((times > 0).sum())], "of_count": [of_count], "more": [more]})

    words = merged.where("words IS NOT NULL").select("part", "words").groupBy("part")
    word_files = write_state(words.applyInArrow(merge_words, "part bigint, file string, tokens bigint, vocabulary bigint, of_count array<bigint>, more bigint"), "word-counts").collect()
    of_count = [sum(f.of_count[k] for f in word_files) for k in range(4)]
    off = _discounts(of_count)
    pairs = sum(f["size"] for f in pair_files)
    unseen = (off[1] * of_count[0] + off[2] * of_count[1] + off[3] * sum(f.more for f in word_files)) / max(pairs, 1)
    return LanguageModel({f.part: f.file for f in pair_files}, {f.part: f.file for f in word_files}, parts, common,
                         sum(f.tokens for f in word_files), sum(f.vocabulary for f in word_files), pairs, pair_discounts, np.append(unseen, off))


def text_scores(model: LanguageModel, text: str) -> Column:
    """Column ``struct<n_tokens, n_known, base_score, score>`` of each row's whole text.

    ``score`` is the log10 probability of the text and its end by the model, ``base_score`` the same
    by single tokens with one added to each count. A null text is empty."""
    return F.arrow_udf(model.score, _SCORES)(F.col(text))
