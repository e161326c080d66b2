"""Finding benchmark passages in training documents with an FM-index per shard of documents.

A benchmark item gives its windows of consecutive words (an item with fewer words is one window).
Each Arrow batch of documents is a shard: its words become numbers, words that no benchmark item
has become separators, stretches too short for any window are left out, and an index over the
rest locates all windows at once. Shards never meet, so nothing is shuffled unless the benchmark is
so large that it is searched in parts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.llm import textbytes as tb
from tagspark.llm.fm_index import FMIndex
from tagspark.sources.state import write_state

#: Benchmark text that Spark's driver and every task hold at a time, about; an item stays whole.
PART_CHARACTERS = 5_000_000
_SPAN_FIELDS = ("start", "end", "first_word", "end_word")
_SPANS = f"array<struct<{','.join(f'{name}:int' for name in _SPAN_FIELDS)}>>"


def _span_array(rows: list[list]) -> pa.Array:
    return pa.array([[dict(zip(_SPAN_FIELDS, span)) for span in row] for row in rows], pa.list_(pa.struct([(name, pa.int32()) for name in _SPAN_FIELDS])))


@dataclass
class Windows:
    """``vocabulary``: sorted word hashes, a word's number is its place plus one. ``words``: a row
    per distinct window and item, padded with zeros; ``item``: its place in ``items``."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    items: list[str]


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, size: int = 10) -> Windows:
    """The windows of all items. Items without words or without an id have none.

    Spark's driver and each task hold all of them; ``find_benchmark_hits`` bounds how many."""
    items = benchmark.where(F.col(item_id).isNotNull() & F.col(text).isNotNull())
    table = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("string").alias("text")).toArrow()
    rows, owners = [], []
    hashes = [np.zeros(0, np.uint64)]
    for block in tb.blocks(table["text"]):
        found = tb.words(block, tb.ALPHANUMERIC)
        cuts = np.searchsorted(found.row, np.arange(len(block) + 1))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            for at in range(a, max(b - size, a) + 1 if b > a else a):
                rows.append(found.hashes[at : min(at + size, b)])
                owners.append(block.first_row + k)
        hashes.append(found.hashes)
    vocabulary = np.unique(np.concatenate(hashes))
    words = np.zeros((len(rows), size), np.int64)
    for k, row in enumerate(rows):
        words[k, : len(row)] = np.searchsorted(vocabulary, row) + 1
    names, item = np.unique(np.array(table["item"].to_pylist(), object)[owners].astype(str), return_inverse=True) if rows else (np.zeros(0, str), np.zeros(0, np.int64))
    distinct = np.unique(np.column_stack([item, words]), axis=0) if rows else np.zeros((0, size + 1), np.int64)
    return Windows(vocabulary, distinct[:, 1:], (distinct[:, 1:] > 0).sum(1), distinct[:, 0], names.tolist())


def benchmark_hits(text: str, windows: Windows) -> Column:
    """A column ``struct<n_words, n_hit, items, spans>`` of each row's whole text.

    ``n_hit``: words inside any occurrence of a window; ``items``: sorted ids of the items found;
    ``spans``: stretches of hit words as (start, end) in code points and (first_word, end_word) in
    words, ends exclusive. Words are letters, digits and characters beyond ASCII, with A-Z lowered.
    A null text has none."""
    shortest = int(windows.lengths.min()) if len(windows.lengths) else 1
    likely = np.zeros(1 << 16, bool)
    likely[(windows.vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True

    def search(text: pa.Array) -> pa.Array:
        n_words = np.zeros(len(text), np.int64)
        sequence, places = [np.zeros(1, np.int64)], [np.zeros((1, 4), np.int64)]
        for block in tb.blocks(text):
            found = tb.words(block, tb.ALPHANUMERIC)
            n_words[block.first_row : block.first_row + len(block)] = np.bincount(found.row, minlength=len(block))
            maybe = np.flatnonzero(likely[(found.hashes & np.uint64(0xFFFF)).astype(np.int64)])
            if not len(maybe) or not len(windows.words):
                continue
            number = np.searchsorted(windows.vocabulary, found.hashes[maybe])
            real = windows.vocabulary[np.minimum(number, len(windows.vocabulary) - 1)] == found.hashes[maybe]
            at, number = maybe[real], number[real] + 1
            # Stretches of known words within a row, each long enough for a window.
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1] + 1) | (found.row[at[1:]] != found.row[at[:-1]])
            stretch = np.cumsum(new) - 1
            keep = np.bincount(stretch, minlength=1)[stretch] >= shortest
            at, number, new = at[keep], number[keep], new[keep]
            if not len(at):
                continue
            points = tb.code_points(block)
            base = points[block.starts[found.row[at]]]
            place = np.column_stack([found.row[at] + block.first_row, at - np.searchsorted(found.row, found.row[at]), points[found.starts[at]] - base, points[found.ends[at]] - base])
            # A separator goes before each stretch.
            where = np.arange(len(at)) + np.cumsum(new)
            spaced, spaced_places = np.zeros(len(at) + new.sum(), np.int64), np.zeros((len(at) + new.sum(), 4), np.int64)
            spaced[where], spaced_places[where] = number, place
            sequence.append(spaced)
            places.append(spaced_places)
        items: list[list[str]] = [[] for _ in range(len(text))]
        spans: list[list[tuple[int, ...]]] = [[] for _ in range(len(text))]
        n_hit = np.zeros(len(text), np.int64)
        words = np.append(np.concatenate(sequence), 0)
        if len(words) > 2:
            place = np.concatenate(places)
            phrase, position = FMIndex(words).find(windows.words, windows.lengths)
            for row, item in np.unique(np.column_stack([place[position, 0], windows.item[phrase]]), axis=0).tolist():
                items[row].append(windows.items[item])
            change = np.bincount(position, minlength=len(words)) - np.bincount(position + windows.lengths[phrase], minlength=len(words))
            hit = np.flatnonzero(np.cumsum(change) > 0)
            n_hit += np.bincount(place[hit, 0], minlength=len(text))
            first = np.append(True, hit[1:] != hit[:-1] + 1)[: len(hit)]
            last = np.append(hit[1:] != hit[:-1] + 1, True)[: len(hit)]
            begin, end = place[hit[first]], place[hit[last]]
            for row, *span in np.column_stack([begin[:, 0], begin[:, 2], end[:, 3], begin[:, 1], end[:, 1] + 1]).tolist():
                spans[row].append(tuple(span))
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_hit), pa.array(items, pa.list_(pa.string())), _span_array(spans)], ["n_words", "n_hit", "items", "spans"])

    return F.arrow_udf(search, f"n_words bigint, n_hit bigint, items array<string>, spans {_SPANS}")(F.col(text))


def _joined_spans(spans: pa.Array) -> pa.Array:
    """Sorted spans of each row, where those that overlap or follow word on word are one."""
    rows = []
    for row in spans.to_pylist():
        out: list[list[int]] = []
        for start, end, first, last in sorted(tuple(span[name] for name in _SPAN_FIELDS) for span in row):
            if out and first <= out[-1][3]:
                out[-1][1], out[-1][3] = max(out[-1][1], end), max(out[-1][3], last)
            else:
                out.append([start, end, first, last])
        rows.append(out)
    return _span_array(rows)


def find_benchmark_hits(docs: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str, size: int = 10) -> DataFrame:
    """``docs`` with a column ``hits`` as ``benchmark_hits`` gives it for the whole benchmark.

    A benchmark of more than ``PART_CHARACTERS`` is searched in parts, one after the other. What
    they find is written by text and merged."""
    parts = max(1, -(-(benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0) // PART_CHARACTERS))
    part = F.pmod(F.xxhash64(item_id, item_text), F.lit(parts))
    windows = lambda k: benchmark_windows(benchmark.where(part == k), item_id, item_text, size)
    if parts == 1:
        return docs.withColumn("hits", benchmark_hits(text, windows(0)))
    key = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("text"), text).alias("b"))
    earlier = []
    for k in range(1, parts):
        found = docs.select(key.alias("_key"), benchmark_hits(text, windows(k)).alias("hits")).where("hits.n_hit > 0")
        earlier.append(write_state(found.groupBy("_key").agg(F.first("hits").alias("hits")), "benchmark-part"))
    merged = reduce(DataFrame.union, earlier).groupBy("_key").agg(F.collect_list("hits").alias("_earlier"))
    rows = docs.withColumn("_key", key).withColumn("_last", benchmark_hits(text, windows(0))).join(merged, "_key", "left")
    rows = rows.withColumn("_all", F.array_append(F.coalesce("_earlier", F.array().cast(merged.schema["_earlier"].dataType)), F.col("_last")))
    rows = rows.withColumn("_spans", F.arrow_udf(_joined_spans, _SPANS)(F.flatten("_all.spans")))
    n_hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    items = F.array_sort(F.array_distinct(F.flatten("_all.items")))
    hits = F.struct(F.col("_last.n_words").alias("n_words"), n_hit.alias("n_hit"), items.alias("items"), F.col("_spans").alias("spans"))
    return rows.select(*docs.columns, hits.alias("hits"))
