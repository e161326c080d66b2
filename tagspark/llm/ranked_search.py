"""Ranked lexical search by sequential reads of impact-sorted lists (no random access).

A list holds a term's documents by falling impact, the score that the term adds to them. A query
reads its terms' lists in step. What has been read gives each document a lower bound of its score,
and the impacts reached in the lists that have not shown it yet give an upper bound. Reading goes on
until every document that could still be among the best has one exact score, ties included.

Documents are searched in segments of bounded size, each with lists of its own, and only a segment's
best documents per query leave its task. Queries too many to hold at once are searched in parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagspark.llm import textbytes as tb
from tagspark.sources.state import write_state

#: Query text that Spark's driver and every task hold at a time, about; a query stays whole.
PART_CHARACTERS = 5_000_000
#: Entries of all lists of a segment, about.
SEGMENT_POSTINGS = 2_000_000
#: Entries of each list that are read first; every further read is twice as long.
FIRST_READ = 128


def _query_terms(queries: DataFrame, query_id: str, text: str) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the queries that have terms, sorted term hashes, and pairs (query, term) by place."""
    table = queries.select(F.col(query_id).alias("id"), F.col(text).cast("string").alias("text")).toArrow().combine_chunks()
    ids = table["id"].combine_chunks() if table["id"].num_chunks else pa.array([], table["id"].type)
    encoded = ids.dictionary_encode("encode")
    number = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for block in tb.blocks(table["text"]):
        found = tb.words(block, tb.ALPHANUMERIC)
        owners.append(number[block.first_row + found.row])
        hashes.append(found.hashes)
    terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs = np.unique(np.column_stack([np.concatenate(owners), term]), axis=0)
    return encoded.dictionary, terms, pairs[:, 0], pairs[:, 1]


def _postings(text: str, terms: np.ndarray) -> Column:
    """Column ``struct<n, terms, counts>``: all terms of a text, and which of ``terms`` it has how often."""
    likely = np.zeros(1 << 16, bool)
    likely[(terms & np.uint64(0xFFFF)).astype(np.int64)] = True

    def find(text: pa.Array) -> pa.Array:
        n, sizes, number, count = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64), [], []
        for block in tb.blocks(text):
            found = tb.words(block, tb.ALPHANUMERIC)
            rows = slice(block.first_row, block.first_row + len(block))
            n[rows] = np.bincount(found.row, minlength=len(block))
            maybe = np.flatnonzero(likely[(found.hashes & np.uint64(0xFFFF)).astype(np.int64)])
            place = np.searchsorted(terms, found.hashes[maybe])
            known = terms[np.minimum(place, len(terms) - 1)] == found.hashes[maybe] if len(terms) else np.zeros(0, bool)
            key, times = np.unique(found.row[maybe[known]] * max(len(terms), 1) + place[known], return_counts=True)
            sizes[rows] = np.bincount(key // max(len(terms), 1), minlength=len(block))
            number.append(key % max(len(terms), 1))
            count.append(times)
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int32))) for x in (number, count)]
        return pa.StructArray.from_arrays([pa.array(n), *lists], ["n", "terms", "counts"])

    return F.arrow_udf(find, "n bigint, terms array<int>, counts array<int>")(F.col(text))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``most`` best, with their exact scores.

    ``lists``: per term its documents (numbers below ``documents``) and their impacts, which fall.
    More than ``most`` are returned where scores tie, and none with a score of 0."""
    lower, seen = np.zeros(documents, np.int64), np.zeros((len(lists), documents), bool)
    reached = np.array([impact[0] if len(impact) else 0 for _, impact in lists], np.int64)
    alive, closed = np.zeros(documents, bool), False
    at, size = 0, FIRST_READ
    while True:
        for k, (docs, impact) in enumerate(lists):
            read, gain = docs[at : at + size], impact[at : at + size]
            if closed:
                read, gain = read[alive[read]], gain[alive[read]]
            else:
                alive[read] = True
            lower[read] += gain
            seen[k, read] = True
            reached[k] = impact[at + size - 1] if at + size < len(impact) else 0
        at, size = at + size, size * 2
        able = np.flatnonzero(alive)
        upper = lower[able] + reached @ ~seen[:, able]
        bar = np.partition(lower[able], -most)[-most] if len(able) >= most else 0
        stays = upper >= max(bar, 1)
        alive[able[~stays]] = False
        able, upper = able[stays], upper[stays]
        # Documents that no list has shown yet can't reach the bar any more, whatever they hold.
        closed = closed or reached.sum() < max(bar, 1)
        if closed and (upper == lower[able]).all():
            return able, lower[able]


def _search_part(docs: DataFrame, doc_id: str, text: str, queries: DataFrame, query_id: str, query_text: str, most: int) -> DataFrame:
    query_ids, terms, query, term = _query_terms(queries, query_id, query_text)
    rows = docs.select(F.col(doc_id).alias("doc"), _postings(text, terms).alias("p"))
    rows = write_state(rows.select("doc", "p.*").where("n > 0"), "postings")
    total, length = rows.agg(F.count("*"), F.sum("n")).first()
    # No more rows than the queries have terms.
    found = rows.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders = np.zeros(len(terms), np.int64)
    holders[found["term"].to_numpy()] = found["count"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    cuts = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.zeros(0, np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch["terms"].flatten())
            if postings >= SEGMENT_POSTINGS:
                yield segment(held)
                held, postings = [], 0
        if held:
            yield segment(held)

    def segment(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, lists = table["doc"].combine_chunks(), table["terms"].combine_chunks()
        row, number = pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()
        count = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        spread = 100 - 90 + 90 * table["n"].to_numpy() * total // length
        impact = weight[number] * (1_000_000_000 * count // (1000 * count + 8 * spread[row]))
        order = np.lexsort((-impact, number))
        row, impact = row[order], impact[order]
        bounds = np.searchsorted(number[order], np.arange(len(terms) + 1))
        # The place of each document by id settles ties.
        rank = np.empty(len(ids), np.int64)
        rank[pc.array_sort_indices(ids).to_numpy()] = np.arange(len(ids))
        out = [np.zeros((0, 3), np.int64)]
        for own in np.split(term, cuts[1:]) if len(cuts) else []:
            best, score = best_documents([(row[bounds[t] : bounds[t + 1]], impact[bounds[t] : bounds[t + 1]]) for t in own], len(ids), most)
            first = np.lexsort((rank[best], -score))[:most]
            out.append(np.column_stack([np.full(len(first), query[cuts[len(out) - 1]]), best[first], score[first]]))
        which, doc, score = np.concatenate(out).T
        return pa.record_batch([query_ids.take(pa.array(which)), ids.take(pa.array(doc)), pa.array(score)], ["query", "doc", "score"])

    kinds = queries.select(F.col(query_id).alias("query")).schema.fields + docs.select(F.col(doc_id).alias("doc")).schema.fields
    return rows.mapInArrow(search, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kinds) + ", score bigint")


def rank_documents(docs: DataFrame, doc_id: str, text: str, queries: DataFrame, query_id: str, query_text: str, most: int = 10) -> DataFrame:
    """``(query id, rank, document id, score)`` of the ``most`` best documents of every query.

    Terms are runs of letters, digits and characters beyond ASCII in the whole text, with A-Z lowered.
    A term counts the more, the fewer documents have it and the more often it stands in a document
    for that one's length; a query's repeated terms count once. All of it is whole numbers, so equal
    scores are equal: the smaller document id (null first) comes first then. Only scores above 0 count.

    Rows of ``queries`` with the same id are one query; a null id is an id. A query or document
    without terms finds nothing and is not found. Repeated rows of ``docs`` are documents each."""
    parts = max(1, -(-(queries.agg(F.sum(F.length(query_text))).first()[0] or 0) // PART_CHARACTERS))
    part = F.pmod(F.xxhash64(query_id), F.lit(parts))
    found = reduce(DataFrame.union, [_search_part(docs, doc_id, text, queries.where(part == k), query_id, query_text, most) for k in range(parts)])
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= most)
    return best.select(F.col("query").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")
