"""Removing long passages that occur more than once, by hashes around anchors.

A byte is removed if it lies in a string of ``LENGTH`` bytes that starts at another place too.
Sorting all suffixes of a corpus would find those strings, but only equality over ``LENGTH``
bytes matters, so nothing is sorted: start positions are gathered into cells, and equal hashes counted:

1. Among the grams of ``GRAM`` bytes inside a string, the one with the smallest hash is its
   anchor; equal strings have it at the same offset. Neighbouring starts with one anchor form a
   cell. A cell's first bucket is named by the content common to all its strings.
2. The bucket is split by a hash of what stands at later and earlier offsets of the cell. A cell alone in
   its first bucket has no repeated string; cells with the same refined name repeat in full.
3. Only the cells in between, at the edges of repeats, are taken apart, and their single strings hashed and counted.

Bucket names are 64-bit hashes of the content, so no order has to be agreed between tasks.

A passage may stand in a third of all documents. Which names are that common is estimated over all
rows by a sketch of bounded size. Cells and strings found to repeat by an exact count of those few
names are spread over all tasks instead of meeting in one; the sketch decides only where rows go.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagspark.llm import textbytes as tb
from tagspark.sources.state import write_state

LENGTH, GRAM, CELL = 400, 100, 128
_OFFSETS = LENGTH - GRAM + 1
#: Names looked for among the most common ones; any other has less than about a thousandth of the rows.
COMMON = 1000
_REPEATED, _UNSURE, _LENT = 0, 1, 2


def _anchors(hashes: tb.RollingHash, size: int) -> np.ndarray:
    """For every start of a string in a block of ``size`` bytes, the position of its anchor."""
    at = np.arange(size - GRAM + 1)
    # The higher half orders by content, the lower one takes the leftmost of equals.
    key = (hashes.of(at, at + GRAM) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    rows = -(-len(key) // _OFFSETS)
    padded = np.full((rows + 1) * _OFFSETS, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(key)] = key
    grid = padded.reshape(-1, _OFFSETS)
    before = np.minimum.accumulate(grid, axis=1).ravel()
    after = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(size - LENGTH + 1)
    return (np.minimum(after[starts], before[starts + _OFFSETS - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _cells(text: pa.Array) -> pa.Array:
    """Per row the cells of its strings: bucket, refined name, first and last start."""
    parts, counts = [np.zeros((0, 4), np.int64)], [np.zeros(1, np.int64)]
    for block in tb.blocks(text):
        sizes = block.ends - block.starts
        if sizes.max() < LENGTH:
            counts.append(np.zeros(len(block), np.int64))
            continue
        hashes = tb.RollingHash(block.data)
        row = np.repeat(np.arange(len(block)), np.maximum(sizes - LENGTH + 1, 0))
        begins = np.cumsum(np.maximum(sizes - LENGTH + 1, 0)) - np.maximum(sizes - LENGTH + 1, 0)
        start = block.starts[row] + np.arange(len(row)) - begins[row]
        anchor = _anchors(hashes, len(block.data))[start]
        cell = (anchor - start) // CELL
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1]) | (row[1:] != row[:-1]))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start)) - 1
        anchor, cell, row = anchor[first], cell[first], row[first]
        near, far = cell * CELL, np.minimum(cell * CELL + CELL, _OFFSETS) - 1
        common = tb.mix(hashes.of(anchor - near, anchor - far + LENGTH) + cell.astype(np.uint64))
        whole = tb.mix(hashes.of(start[first], start[last] + LENGTH) + (anchor - start[first]).astype(np.uint64))
        base = block.starts[row]
        parts.append(np.column_stack([common.view(np.int64), whole.view(np.int64), start[first] - base, start[last] - base]))
        counts.append(np.bincount(row, minlength=len(block)))
    flat = np.concatenate(parts)
    kinds = [np.int64, np.int64, np.int32, np.int32]
    cells = pa.StructArray.from_arrays([pa.array(flat[:, k].astype(kind)) for k, kind in enumerate(kinds)], ["bucket", "name", "first", "last"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), cells)


def _ranges(column: pa.Array) -> list[np.ndarray]:
    """Rows of ``array<struct<...>>`` as arrays with a column per field; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten()
    table = np.column_stack([flat.field(k).to_numpy(zero_copy_only=False) for k in range(flat.type.num_fields)])
    return np.split(table, np.cumsum(sizes)[:-1])


def _removed(starts: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings that start in the ranges (first, last)."""
    runs: list[tuple[int, int]] = []
    for first, last in starts[np.argsort(starts[:, 0], kind="stable")].tolist():
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], last + LENGTH))
        else:
            runs.append((first, last + LENGTH))
    return runs


def _without(data: np.ndarray, runs: list[tuple[int, int]]) -> tuple[str, str]:
    """SHA-256 of the bytes outside ``runs``, and their text without characters that a run cuts in two."""
    parts, at = [], 0
    for start, end in runs:
        parts.append(data[at:start].tobytes())
        at = end
    parts.append(data[at:].tobytes())
    return hashlib.sha256(b"".join(parts)).hexdigest(), "".join(part.decode("utf-8", "ignore") for part in parts)


_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _results(found: list) -> list[pa.Array]:
    runs = [None if r is None else [{"start": a, "end": b} for a, b in r[0]] for r in found]
    return [pa.array(runs, _RUNS), *(pa.array([None if r is None else r[k] for r in found], pa.string()) for k in (1, 2))]


def _settle(text: pa.Array, cells: pa.Array) -> pa.Array:
    """Results of the rows that are settled, and the hashes of the strings still to compare."""
    cells, found, strings = _ranges(cells), [], []
    for block in tb.blocks(text):
        hashes = None
        for k, (a, b) in enumerate(zip(block.starts, block.ends)):
            own = cells[block.first_row + k]
            kind = own[:, 2]
            found.append(None if (kind == _UNSURE).any() else (runs := _removed(own[:, :2]), *_without(block.data[a:b], runs)))
            open_ = own[kind != _REPEATED]
            if not len(open_):
                strings.append(np.zeros(0, np.int64))
                continue
            hashes = hashes or tb.RollingHash(block.data)
            start = np.concatenate([np.arange(first, last + 1) for first, last, _ in open_]) + a
            strings.append(hashes.of(start, start + LENGTH).view(np.int64))
    return pa.StructArray.from_arrays([*_results(found), pa.array(strings, pa.list_(pa.int64()))], ["spans", "kept", "left", "strings"])


def _finish(text: pa.Array, cells: pa.Array, more: pa.Array) -> pa.Array:
    cells, more, found = _ranges(cells), more.fill_null([]).to_pylist(), []
    for block in tb.blocks(text):
        for k, (a, b) in enumerate(zip(block.starts, block.ends)):
            own = cells[block.first_row + k]
            single = np.array(more[block.first_row + k], np.int64)
            starts = np.concatenate([own[own[:, 2] != _UNSURE, :2], np.column_stack([single, single])])
            found.append((runs := _removed(starts), *_without(block.data[a:b], runs)))
    return pa.StructArray.from_arrays(_results(found), ["spans", "kept", "left"])


def _common(rows: DataFrame, column: str) -> Column:
    """Whether ``column`` holds one of its most common values."""
    top = rows.agg(F.expr(f"approx_top_k({column}, {COMMON}, {16 * COMMON})").alias("top")).first()["top"]
    return F.col(column).isin([item["item"] for item in top or [] if item["count"] > COMMON])


def repeated_passages(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """``(id, n_bytes, spans, kept_sha256, text)``: the removed runs (start, end) of each row's UTF-8
    bytes, end exclusive, the SHA-256 of the remaining bytes, and the text that is left. A character that
    a run cuts in two is not part of that text.

    Every occurrence of a repeated string is removed, the first one too. A null text is empty.
    Rows are told apart by a hash of id and text, so repeated ids do no harm."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    cells = rows.select("row", F.explode(F.arrow_udf(_cells, "array<struct<bucket:bigint,name:bigint,first:int,last:int>>")("text")).alias("c")).select("row", "c.*")

    cells = write_state(cells, "cells")

    # One cell stands in its bucket for all those with a common name; the others are repeated.
    wide = _common(cells, "bucket")
    leads = cells.where(_common(cells, "name")).groupBy("name").agg(F.min(F.struct("row", "first")).alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    cells = cells.join(F.broadcast(leads), "name", "left").withColumn("led", F.col("lead").isNotNull())
    cells = cells.withColumn("copy", F.col("led") & (F.struct("row", "first") != F.col("lead"))).withColumn("wide", wide).drop("lead")
    # Cells of a common bucket meet by name only, as if others there were still to compare.
    group = F.when(F.col("copy"), F.xxhash64("row", "first")).when(F.col("wide"), F.xxhash64("bucket", "name")).otherwise(F.col("bucket"))
    cells = cells.withColumn("bucket", group).repartition("bucket")
    named = Window.partitionBy("bucket", "name")
    bucket = Window.partitionBy("bucket")
    cells = cells.withColumn("alike", F.count("*").over(named) + F.col("led").cast("int")).withColumn("nth", F.row_number().over(named.orderBy("row", "first")))
    cells = cells.withColumn("all", F.count("*").over(bucket)).withColumn("unsure", F.count_if(F.col("alike") == 1).over(bucket))
    lent = ~F.col("copy") & (F.col("nth") == 1) & (F.col("wide") | (F.col("unsure") > 0))
    kind = F.when(F.col("alike") == 1, _UNSURE).when(lent, _LENT).otherwise(_REPEATED)
    marks = cells.where((F.col("all") > 1) | F.col("led") | F.col("wide")).groupBy("row").agg(F.collect_list(F.struct("first", "last", kind.alias("kind"))).alias("cells"))

    settle = F.arrow_udf(_settle, "spans array<struct<start:int,end:int>>, kept string, left string, strings array<bigint>")
    joined = rows.join(marks, "row", "left").select("id", "row", "text", F.coalesce("cells", F.array().cast("array<struct<first:int,last:int,kind:int>>")).alias("cells"))
    judged = joined.withColumn("r", settle("text", "cells"))
    pending = F.col("r.kept").isNull()
    open_cells = F.filter("cells", lambda c: c["kind"] != _REPEATED)
    state = write_state(
        judged.select(
            "id", "row", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "r.spans", "r.kept", "r.strings",
            F.when(pending, F.col("text")).otherwise(F.col("r.left")).alias("text"), F.when(pending | (F.size(open_cells) > 0), F.col("cells")).alias("cells"),
        ),
        "repeats",
    )

    # The strings of unsettled cells, one by one.
    starts = F.flatten(F.transform(F.filter("cells", lambda c: c["kind"] != _REPEATED), lambda c: F.transform(F.sequence(c["first"], c["last"]), lambda s: F.when(c["kind"] == _UNSURE, s))))
    strings = state.where(F.size("strings") > 0).select("row", F.explode(F.arrays_zip(F.col("strings").alias("string"), starts.alias("start"))).alias("s")).select("row", "s.*")
    known = strings.where(_common(strings, "string")).groupBy("string").agg(F.count("*").alias("known")).where("known > 1")
    strings = strings.join(F.broadcast(known), "string", "left")
    group = F.when(F.col("known").isNotNull(), F.xxhash64("row", "start")).otherwise(F.col("string"))
    counted = strings.withColumn("n", F.coalesce("known", F.count("*").over(Window.partitionBy(group, "string"))))
    again = counted.where("n > 1 AND start IS NOT NULL")
    more = again.groupBy("row").agg(F.collect_list("start").alias("more"))
    finish = F.arrow_udf(_finish, "spans array<struct<start:int,end:int>>, kept string, left string")
    late = state.where("kept IS NULL").join(more, "row", "left").select("id", "n_bytes", finish("text", "cells", "more").alias("r"))
    done = state.where("kept IS NOT NULL").select("id", "n_bytes", "spans", "kept", "text")
    return done.union(late.select("id", "n_bytes", "r.spans", "r.kept", "r.left")).toDF(id_col, "n_bytes", "spans", "kept_sha256", text)
