"""Document lengths in flat token files that have no index.

A flat file is a run of token ids, all of the same width, where a separator id ends each
document. Files are read in blocks, by ranges; each block is searched for separators in one numpy
pass. A document may start blocks earlier than it ends, so a running maximum over the block
summaries of a file (a prefix scan) hands each block the end of the last document before it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagspark.sources.state import write_state


def _open(path: str) -> pa.NativeFile:
    if re.match("file:/+", path):
        return fs.LocalFileSystem().open_input_file(re.sub("^file:/+", "/", path))
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def document_lengths(spark: SparkSession, folder: str, separator: int, token_bytes: int = 2, block_tokens: int = 4 << 20) -> DataFrame:
    """``(file, document, start, n_tokens, complete)`` of every document in a folder of files.

    ``document`` counts from 0 in its file; ``start`` is its first token's place; the separator
    is not counted. Tokens after the last separator are a document that is not ``complete``. An
    empty file has no documents. Ids are little-endian and unsigned."""
    kind = np.dtype(f"<u{token_bytes}")

    def search(path: pa.Array, first: pa.Array, length: pa.Array) -> pa.Array:
        out = []
        for name, a, total in zip(path.to_pylist(), first.to_pylist(), length.to_pylist()):
            count = min(block_tokens, total - a)
            with _open(name) as file:
                file.seek(a * token_bytes)
                ids = np.frombuffer(file.read(count * token_bytes), kind)
            ends = np.flatnonzero(ids == separator) + a
            out.append(np.append(ends, total) if a + count == total and ids[-1] != separator else ends)
        return pa.array(out, pa.list_(pa.int64()))

    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), F.floor(F.col("length") / token_bytes).alias("tokens")).where("tokens > 0")
    blocks = files.select("file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("at"))
    blocks = blocks.repartition(max(1, blocks.count()), "file", "at")
    found = write_state(blocks.withColumn("ends", F.arrow_udf(search, "array<bigint>")("file", "at", "tokens")), "separators")
    # Only a block's last separator and their number pass through the window of its file.
    summaries = found.select("file", "at", F.when(F.size("ends") > 0, F.element_at("ends", -1)).alias("last"), F.size("ends").alias("n"))
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    begin, earlier = F.coalesce(F.max("last").over(before) + 1, F.lit(0)), F.coalesce(F.sum("n").over(before), F.lit(0))
    carried = found.join(summaries.select("file", "at", begin.alias("begin"), earlier.alias("earlier")), ["file", "at"])
    start = F.when(F.col("k") > 0, F.get("ends", F.col("k") - 1) + 1).otherwise(F.col("begin"))
    rows = carried.select("file", "tokens", "begin", "earlier", "ends", F.posexplode("ends").alias("k", "end"))
    return rows.select("file", (F.col("earlier") + F.col("k")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), (F.col("end") < F.col("tokens")).alias("complete"))
