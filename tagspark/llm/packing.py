"""Packing documents into token sequences of a fixed length by the sum-of-squares rule.

Pieces of documents are placed longest first. Each goes into the open sequence whose choice
makes the sum, over all residual gaps, of (open sequences with that gap) squared smallest; a new
sequence is opened only when the piece fits in none. Keeping those counts low and even leaves a
fitting gap for most later pieces. Only lengths are packed: token ids never leave their task.

Groups of about ``GROUP_ROWS`` documents, dealt out by a hash, are packed apart, so that no task
grows with the corpus; a group wastes a few unfilled sequences among thousands.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.llm import textbytes as tb, tokens

GROUP_ROWS = 50_000


def token_pieces(text: str, vocabulary: str, length: int = 1024, end_id: int = 2) -> Column:
    """A column ``array<struct<piece, start, length, ids_crc32>>`` of each row's token pieces.

    A row is its text's ids and ``end_id`` (a null or empty text: that id alone). An added token
    of the vocabulary that stands in a text is one id. A row of more
    than ``length`` tokens is cut into pieces of that length, of which the first may be shorter."""

    def cut(text: pa.Array) -> pa.Array:
        rows = []
        for block in tb.blocks(text):
            ids, offsets = tokens.load(vocabulary).encode_with_added(block)
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                row = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                first = len(row) % length or length
                cuts = [0, *range(first, len(row) + 1, length)]
                rows.append([(k, i, j - i, zlib.crc32(row[i:j])) for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:]))])
        flat = np.array([x for row in rows for x in row], np.int64).reshape(-1, 4)
        fields = [pa.array(flat[:, 0].astype(np.int32))] + [pa.array(flat[:, k]) for k in (1, 2, 3)]
        pieces = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)), pieces)

    return F.arrow_udf(cut, "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")(F.col(text))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length; ``lengths`` are 1 to ``capacity``, longest first."""
    open_with = np.zeros(capacity + 1, np.int64)
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for k, size in enumerate(lengths.tolist()):
        # Taking a sequence from gap g to g - size changes the sum by 2 * (1 + N[g - size] - N[g]).
        change = np.where(open_with[size:] > 0, -2 * open_with[size:] + 1, np.iinfo(np.int64).max // 2)
        change[1:] += 2 * open_with[1 : capacity - size + 1] + 1
        left = int(change.argmin())
        gap = left + size
        if gaps[gap]:
            sequence[k] = gaps[gap].pop()
            open_with[gap] -= 1
        else:
            gap, left = capacity, capacity - size
            sequence[k], used = used, used + 1
        offset[k] = capacity - gap
        if left:
            gaps[left].append(int(sequence[k]))
            open_with[left] += 1
    return sequence, offset


def pack(pieces: DataFrame, id_col: str, documents: int, length: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of (id, piece, start, length, ids_crc32).

    ``documents`` is how many documents there are, which sets the number of groups. Repeated
    rows are packed as often as they occur; rows with a null id are packed like others."""
    groups = max(1, round(documents / GROUP_ROWS))

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "ids_crc32"], ascending=[False, True], kind="stable")
        sequence, offset = sum_of_squares(group["length"].to_numpy(), length)
        return group.assign(sequence_id=sequence * groups + int(key[0]), offset=offset).drop(columns="pack_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint, offset bigint"
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.lit("pack"), F.col(id_col), "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(place, schema)
