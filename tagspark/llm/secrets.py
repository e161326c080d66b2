"""Secret scanning: patterns of known kinds, and strings that look random.

A string looks random if a Markov model of the characters of random strings explains it better
than one of ordinary words and identifiers, by a log-likelihood ratio. Both models are counted
from labelled strings. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?:(?i)(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Strings long enough to be judged by their characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex", "random")
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Weight of a character's overall share against counted pairs.
PRIOR = 5


def _matches(text: str, pattern: str) -> Column:
    """All matches, with the length of the text between each and the one before."""
    found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    return F.when(F.col(text).rlike(pattern), F.arrays_zip(found.alias("match"), F.transform(F.split(text, pattern, -1), F.length).alias("gap")))


def _spans(found: str, kind: int, keep=lambda match: F.lit(True)) -> Column:
    """Sorted (start, kind, end) of the kept matches, in code points, end exclusive."""
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(acc: Column, m: Column) -> Column:
        begin = acc["at"] + m["gap"]
        end = begin + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["match"].isNotNull() & keep(m["match"]), F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return F.coalesce(F.aggregate(found, start, add, lambda acc: acc["spans"]), empty)


def labelled_strings(docs: DataFrame, text: str) -> DataFrame:
    """Strings of a corpus as ``(value, random)``: what the patterns find counts as random, words
    of eight letters or more count as ordinary."""
    secret = F.concat(
        F.regexp_extract_all(F.col(text), F.lit(ASSIGN), F.lit(2)),
        F.regexp_extract_all(F.col(text), F.lit(ACCESS), F.lit(0)),
        F.regexp_extract_all(F.col(text), F.lit(HEX), F.lit(0)),
    )
    plain = F.regexp_extract_all(F.col(text), F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{8,}+(?![0-9+/=])"), F.lit(0))
    both = F.array(F.struct(F.lit(True).alias("random"), secret.alias("v")), F.struct(F.lit(False).alias("random"), plain.alias("v")))
    return docs.select(F.explode(both).alias("x")).select("x.random", F.explode("x.v").alias("value"))


def fit_log_ratios(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio (random against ordinary) of each pair of ASCII characters, at place
    128 * first + second; all zero if either kind has no strings.

    Pairs are counted by Spark; at most two counts per pair of ``CHARACTERS`` reach its driver."""
    characters = labelled.where(F.length("value") >= 8).select("random", F.split("value", "").alias("c"))
    pairs = characters.select("random", F.explode(F.transform("c", lambda c, k: F.struct(F.ascii(c).alias("a"), F.ascii(F.get("c", k + 1)).alias("b")))).alias("p"))
    known = F.col("p.a").isin([ord(c) for c in CHARACTERS]) & F.col("p.b").isin([ord(c) for c in CHARACTERS])
    counts = {(r["random"], r["a"], r["b"]): r["count"] for r in pairs.where(known).groupBy("random", "p.a", "p.b").count().collect()}
    table = [0.0] * 128 * 128
    if len({kind for kind, _, _ in counts}) < 2:
        return table
    codes = [ord(c) for c in CHARACTERS]
    # Rare pairs lean on how common their second character is among all strings of the kind.
    share = {}
    for kind in (True, False):
        seen = {b: sum(counts.get((kind, a, b), 0) for a in codes) + 0.5 for b in codes}
        share[kind] = {b: n / sum(seen.values()) for b, n in seen.items()}
    for a in codes:
        totals = {kind: sum(counts.get((kind, a, b), 0) for b in codes) + PRIOR for kind in share}
        for b in codes:
            odds = {kind: (counts.get((kind, a, b), 0) + PRIOR * share[kind][b]) / totals[kind] for kind in share}
            table[128 * a + b] = math.log(odds[True] / odds[False])
    return table


def find_secrets(docs: DataFrame, text: str, keep: list[str], log_ratios: list[float], least: float = 12.0) -> DataFrame:
    """Add ``base`` and ``spans`` to the columns named in ``keep``: arrays of (start, kind, end).

    ``kind`` counts in ``KINDS``. ``base`` holds what the patterns find; ``spans`` adds strings
    whose log-likelihood ratio reaches ``least`` outside of them. A null text has no spans."""
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in log_ratios)), ",").cast("array<double>")
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    patterns = {"_assign": ASSIGN, "_access": ACCESS, "_hex": HEX, "_candidate": CANDIDATE}
    rows = rows.select(*keep, *[_matches("_text", p).alias(name) for name, p in patterns.items()])

    def looks_random(match: Column) -> Column:
        codes = F.transform(F.split(match, ""), F.ascii)
        start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("sum"))
        return F.aggregate(codes, start, lambda acc, c: F.struct(c.alias("before"), (acc["sum"] + F.get(ratios, acc["before"] * 128 + c)).alias("sum")), lambda acc: acc["sum"]) >= least

    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= 8
    rows = rows.select(
        *keep,
        F.sort_array(F.concat(_spans("_assign", 0, long_value), _spans("_access", 1), _spans("_hex", 2))).alias("base"),
        _spans("_candidate", 3, looks_random).alias("_random"),
    )
    apart = F.filter("_random", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return rows.select(*keep, "base", F.sort_array(F.concat("base", apart)).alias("spans"))


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
