"""Near-duplicate documents by HyperMinHash signatures, confirmed on whole shingle sets.

A text is the set of its shingles (runs of words). Each register of its signature keeps one
minimum hash of that set in 16 bits: the number of leading zeros and ten mantissa bits. Runs of
``ROWS`` registers form bands; sets that agree in a band are candidates. Two sets with a Jaccard
similarity of 0.8 share none of the 40 bands with a probability below 0.00001.

Candidates are gathered into groups (components of the graph of shared bands), whose members are
compared in blocks of bounded size: the signatures give an estimate of the similarity, corrected
for registers that agree by chance, and pairs near or above the limit are confirmed on the sets.
Equal sets count as one throughout, however many documents have them, and a block returns which
sets hang together, not the pairs, so groups of thousands of copies stay cheap.

A group too large for one block is dealt over several, and one of its sets visits them all: this
links a large cluster of near copies at the cost of reading it once. Sets that still hang apart are
then compared within each band they share, those outside the band's largest cluster with all others.
Long chains of weakly similar texts thus cost a bounded number of copies of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspark.llm import textbytes as tb
from tagspark.llm.components import connected_components
from tagspark.operators.key_filter import may_be_in
from tagspark.sources.state import write_state

BANDS, ROWS = 40, 6
MANTISSA_BITS = 10
#: Shingles in a block of candidates, eight bytes each; a set counts as this many at least.
BLOCK_SHINGLES, LEAST_SHINGLES = 1 << 20, 64
_REGISTERS = BANDS * ROWS
_SEEDS = np.random.default_rng(5).integers(1, 1 << 32, (_REGISTERS, 2), dtype=np.uint32) | np.uint32(1)


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Registers (rows, 240) of non-empty sets of 32-bit hashes."""
    out = np.empty((len(offsets) - 1, _REGISTERS), np.uint16)
    for k, (a, b) in enumerate(_SEEDS):
        x = (shingles ^ b) * a
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        x ^= x >> np.uint32(13)
        mantissa, exponent = np.frexp(np.minimum.reduceat(x, offsets[:-1]).astype(np.float64) + 1)
        zeros = np.maximum(33 - exponent, 0)
        out[:, k] = (zeros << MANTISSA_BITS) | ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return out


def similarity_estimate(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity, corrected for registers that agree by chance.

    Minima of unrelated sets share a number of leading zeros with a probability that follows
    from the set sizes, and then their mantissa bits in one of 2**10 cases."""
    agree = (others == one).mean(1)
    zeros = np.arange(33)
    has = lambda n: (1 - 0.5 ** (zeros + 1)) ** np.asarray(n)[..., None] - (1 - 0.5**zeros) ** np.asarray(n)[..., None]
    chance = (has(size) * has(sizes)).sum(-1) / (1 << MANTISSA_BITS)
    return (agree - chance) / (1 - chance)


def link_group(sets: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """Which sets hang together by links of at least ``percent``: the first member of each."""
    m, sizes = len(offsets) - 1, np.diff(offsets)
    group = np.arange(m)
    _, dense = np.unique(sets, return_inverse=True)
    marked = np.zeros(dense.max() + 1, bool)
    registers = signatures((sets >> np.uint64(32)).astype(np.uint32), offsets) if m > 8 else None
    for k in range(m - 1):
        others = k + 1 + np.flatnonzero((group[k + 1 :] != group[k]) & (100 * np.minimum(sizes[k + 1 :], sizes[k]) >= percent * np.maximum(sizes[k + 1 :], sizes[k])))
        if registers is not None and len(others):
            # Six standard errors of an estimate from 240 registers are below 0.16.
            others = others[similarity_estimate(registers[k], registers[others], sizes[k], sizes[others]) >= percent / 100 - 0.16]
        if not len(others):
            continue
        marked[dense[offsets[k] : offsets[k + 1]]] = True
        each = sizes[others]
        ends = np.cumsum(each)
        shared = np.add.reduceat(marked[dense[np.repeat(offsets[others] - ends + each, each) + np.arange(ends[-1])]], ends - each, dtype=np.int64)
        marked[dense[offsets[k] : offsets[k + 1]]] = False
        linked = others[100 * shared >= percent * (sizes[k] + each - shared)]
        if len(linked):
            joined = np.isin(group, np.append(group[linked], group[k]))
            group[joined] = group[joined].min()
    return group


def _shingled(text: str, size: int, bands: bool):
    """Column ``struct<n, fingerprint, bands | shingles>`` of a text's shingle set."""

    def encode(text: pa.Array) -> pa.Array:
        n, prints, values = [], [], []
        for block in tb.blocks(text):
            found, offsets = tb.shingles(tb.words(block), len(block), size)
            sizes = np.diff(offsets)
            some = np.flatnonzero(sizes)
            fingerprint = np.zeros(len(block), np.uint64)
            if len(some):
                fingerprint[some] = tb.mix(np.add.reduceat(tb.mix(found + np.uint64(1)), offsets[some]) + sizes[some].astype(np.uint64))
            n.append(sizes)
            prints.append(fingerprint.view(np.int64))
            if not bands:
                values += np.split(found.view(np.int64), offsets[1:-1])
                continue
            keys = np.zeros((len(block), BANDS), np.uint64)
            if len(some):
                short = (found >> np.uint64(32)).astype(np.uint32)
                registers = signatures(short, np.append(offsets[some], len(short))).reshape(len(some), BANDS, ROWS)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(some), BANDS))
                for k in range(ROWS):
                    key = tb.mix(key * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, k])
                keys[some] = key
            values += [row if size else row[:0] for row, size in zip(keys.view(np.int64), sizes)]
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))
        return pa.StructArray.from_arrays([join(n), join(prints), pa.array(values, pa.list_(pa.int64()))], ["n", "fingerprint", "x"])

    return F.arrow_udf(encode, "n bigint, fingerprint bigint, x array<bigint>")(F.col(text))


def _dealt(members: DataFrame) -> DataFrame:
    """``(id, fingerprint, places)``: the blocks (slot, group) in which each set is compared.

    A group's blocks form a grid. A member stands in one row of it, a guest in one column too, so
    every guest meets every member once, and no block holds more than a row's and a column's share."""
    total = lambda weight: F.greatest(F.ceil(F.sum(weight) / BLOCK_SHINGLES), F.lit(1)).cast("int")
    grid = members.groupBy("group").agg(total("weight").alias("rows"), total(F.when(F.col("guest"), F.col("weight"))).alias("columns"))
    slots = max(1, -(-(members.agg(F.sum("weight")).first()[0] or 0) // BLOCK_SHINGLES))
    row, column = (F.pmod(F.xxhash64(F.lit(seed), "fingerprint"), F.col(size)) for seed, size in ((1, "rows"), (2, "columns")))
    along = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda at: row * F.col("columns") + at)
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda at: at * F.col("columns") + column)
    cells = F.when(F.col("guest"), F.array_union(along, down)).otherwise(along)
    # Small groups share blocks.
    slot = lambda cell: F.when(F.col("rows") * F.col("columns") == 1, F.pmod(F.xxhash64("group"), F.lit(slots))).otherwise(F.xxhash64("group", cell))
    places = F.transform(cells, lambda cell: F.struct(slot(cell).alias("slot"), F.col("group").alias("group")))
    return members.join(grid, "group").groupBy("id", "fingerprint").agg(F.flatten(F.collect_list(places)).alias("places"))


def _apart(rows: DataFrame, members: DataFrame, found: DataFrame) -> DataFrame:
    """Members of groups of several blocks that share a band with sets they do not hang together
    with yet, once for each such band; guests are those outside the band's largest cluster."""
    large = members.groupBy("group").agg(F.sum("weight").alias("size")).where(F.col("size") > BLOCK_SHINGLES).select("group")
    unsure = members.join(large, "group", "left_semi").join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    unsure = unsure.select("id", "fingerprint", "weight", F.coalesce("component", "fingerprint").alias("cluster"))
    bands = rows.where("id IS NOT NULL").join(unsure.select("fingerprint", "cluster", "weight", F.col("id").alias("first")), "fingerprint").where("id = first")
    banded = bands.select("id", "fingerprint", "weight", "cluster", F.explode("bands").alias("group")).distinct()
    clusters = banded.groupBy("group", "cluster").agg(F.sum("weight").alias("size"))
    split = clusters.groupBy("group").agg(F.max(F.struct("size", "cluster"))["cluster"].alias("largest"), F.count("*").alias("n")).where("n > 1")
    return write_state(banded.join(split, "group").select("id", "fingerprint", "weight", "group", (F.col("cluster") != F.col("largest")).alias("guest")), "apart")


def _links(texts: DataFrame, dealt: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Edges ``(a, b)`` between the sets that hang together within a block."""
    dealt = write_state(dealt, "dealt")
    # Candidates grow with the corpus, so they are merged with the texts, never broadcast; a filter
    # of their ids keeps most other texts out of the shuffle. A repeated id can bring other texts
    # along; the fingerprint tells them apart.
    found = texts.where(may_be_in(dealt, "id", "id")).join(dealt.hint("merge"), "id")
    sets = found.select("places", "fingerprint", _shingled("text", shingle_words, bands=False).alias("s")).where("s.fingerprint = fingerprint")
    placed = sets.select("fingerprint", F.col("s.x").alias("shingles"), F.explode("places").alias("place")).select("place.*", "fingerprint", "shingles")

    def link(table: pa.Table) -> pa.Table:
        table = table.select(["group", "slot", "fingerprint", "shingles"]).sort_by([("group", "ascending"), ("fingerprint", "ascending")]).combine_chunks()
        group, node = table["group"].to_numpy(), table["fingerprint"].to_numpy()
        shingles = table["shingles"].combine_chunks()
        offsets = np.concatenate([[0], np.cumsum(shingles.value_lengths().to_numpy())])
        flat = shingles.flatten().to_numpy().view(np.uint64)
        cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1])).tolist() + [len(group)]
        first = np.arange(len(group))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                first[a:b] = a + link_group(flat[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], percent)
        linked = first != np.arange(len(group))
        return pa.table({"a": node[linked], "b": node[first[linked]]})

    return placed.groupBy("slot").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str, text: str, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)`` of every row of ``docs``.

    Documents are linked if their shingle sets have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest id that links lead to. Words lie between white space, with
    A-Z lowered. A text with fewer words than a shingle is one shingle of all its words; one
    without words, or null, links with nothing. A row without an id has no component."""
    rows = docs.select(F.col(id_col).alias("id"), _shingled(text, shingle_words, bands=True).alias("s"))
    rows = write_state(rows.select("id", "s.n", "s.fingerprint", F.col("s.x").alias("bands")), "signatures")

    # Sets that share a band, as edges to the smallest fingerprint there.
    banded = rows.where("id IS NOT NULL").select("fingerprint", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("fingerprint").alias("hub"), F.max("fingerprint").alias("top")).where("hub <> top").drop("top")
    edges = banded.join(shared, "band").select(F.col("fingerprint").alias("a"), F.col("hub").alias("b"))
    candidates = connected_components(edges)

    # One document stands for each candidate set.
    classes = rows.where("id IS NOT NULL AND n > 0").groupBy("fingerprint").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    members = classes.join(candidates.withColumnRenamed("node", "fingerprint"), "fingerprint").withColumnRenamed("component", "group")
    members = write_state(members.withColumn("weight", F.greatest("n", F.lit(LEAST_SHINGLES))), "candidates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    visitor = members.where(F.col("weight") <= BLOCK_SHINGLES // 8).groupBy("group").agg(F.min("fingerprint").alias("visitor"))
    dealt = _dealt(members.join(visitor, "group", "left").withColumn("guest", F.col("fingerprint").eqNullSafe(F.col("visitor"))))
    links = write_state(_links(texts, dealt, shingle_words, percent), "links")
    found = connected_components(links)

    apart = _apart(rows, members, found)
    if not apart.isEmpty():
        found = connected_components(links.union(_links(texts, _dealt(apart), shingle_words, percent)))
    found = found.withColumnRenamed("node", "fingerprint")

    # Every document takes the smallest id of its component.
    joined = rows.select("id", "n", "fingerprint").join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = joined.where("n > 0").groupBy("component").agg(F.min("id").alias("least"))
    ids = joined.join(least, "component", "left")
    return ids.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id"))).alias("component_id"))
