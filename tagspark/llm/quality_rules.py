"""Quality rules whose cutoffs keep the share of wrongly rejected good documents below a limit.

Each rule is a statistic of a text where more is worse. In every stratum (a language, say), labelled
documents show how many good ones each cutoff on a fixed grid would reject, and an exact binomial
test must refute that this is more than the limit. Two ways to set cutoffs are tried:

- one cutoff for all rules, tested on the documents that any rule rejects, at the full limit. A few
  hundred good labels are enough;
- a cutoff for each rule, each tested at its share of the limit. This takes more labels, but a rule
  that good documents often break does not hold back the others.

Cutoffs are tested from the mildest down, and a stricter one never rejects fewer documents, so each
sequence needs no correction for its length; the level is divided over sequences and strata only.
Of the two ways, the one that rejects more poor documents is used, or fewer good ones if they tie.
Without enough labels nothing is rejected.

All of it runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Cutoffs are multiples of 1 / GRID.
GRID = 25
#: Statistics where more is worse, near 0 to 1.
RULES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "long_words": "try_divide(word_chars, 20 * n_words)",
}
#: Names the one cutoff for all rules while cutoffs are fitted, and its part of the level.
TOGETHER, TOGETHER_LEVEL = "together", 0.9


def text_statistics(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Counts over the whole text of each row, beside the columns named in ``keep``.

    ``n_words``: words between white space; ``word_chars``: their code points; ``n_symbols``:
    characters of ``SYMBOLS``; ``n_lines``: lines with a word, ``n_dup_lines``: those equal to an
    earlier one; ``n_repeat_words``: words inside runs of three words that occur again in the
    text. A null text has none of them. Runs are compared by 64-bit hashes."""
    trimmed = F.btrim("_text", F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    without = lambda characters: F.length(F.translate("_text", characters, ""))
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = rows.select(
        *keep,
        without(SPACES).cast("long").alias("word_chars"),
        (F.length("_text") - without(SYMBOLS)).cast("long").alias("n_symbols"),
        words.alias("_words"),
        lines.alias("_lines"),
    )
    runs = F.transform("_words", lambda word, k: F.struct(F.xxhash64(word, F.get("_words", k + 1), F.get("_words", k + 2)).alias("run"), k.alias("at")))
    rows = rows.select(
        *keep,
        "word_chars",
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > 3, F.slice(runs, F.lit(1), F.size("_words") - 2)).alias("_runs"),
    )
    counts = [*keep, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    again = F.size(F.array_distinct("_runs.run")) < F.size("_runs")
    rows = rows.select(*counts, F.when(again, F.sort_array("_runs")).alias("_sorted"))
    same = lambda run, k: (run["run"] == F.get("_sorted", k - 1)["run"]) | (run["run"] == F.get("_sorted", k + 1)["run"])
    rows = rows.select(*counts, F.sort_array(F.transform(F.filter("_sorted", lambda run, k: F.coalesce(same(run, k), F.lit(False))), lambda run: run["at"])).alias("_at"))
    covered = F.transform("_at", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("_at", k + 1) - at, F.lit(3))))
    return rows.select(*counts, F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x), F.lit(0).cast("long")).alias("n_repeat_words"))


def _rule_bins() -> Column:
    """Per rule its name and the highest grid cutoff that its statistic reaches."""
    value = lambda rule: F.floor(F.least(F.coalesce(rule, F.lit(0.0)), F.lit(1.0)) * GRID).cast("int")
    return F.array(*[F.struct(F.lit(name).alias("rule"), value(F.expr(rule)).alias("bin")) for name, rule in RULES.items()])


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term downwards from X = k."""
    k = F.least(k, n).cast("int")
    log_choose = F.aggregate(F.sequence(F.lit(0), k), F.lit(0.0), lambda total, i: total + F.when(i > 0, F.log((n - i + 1) / i)).otherwise(0.0))
    first = F.exp(log_choose + k * math.log(p) + (n - k) * math.log1p(-p))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    step = lambda acc, i: F.when(i > 0, acc["term"] * i * (1 - p) / ((n - i + 1) * p)).otherwise(0.0)
    terms = F.aggregate(F.reverse(F.sequence(F.lit(0), k)), start, lambda acc, i: F.struct(step(acc, i).alias("term"), (acc["sum"] + step(acc, i)).alias("sum")))
    return F.least(F.lit(1.0), first * terms["sum"])


def _broken(bins: Column, cutoffs: Column) -> Column:
    """Whether a rule's statistic reaches its cutoff."""
    return F.exists(bins, lambda r: F.coalesce(r["bin"] >= cutoffs[r["rule"]], F.lit(False)))


def fit_cutoffs(labelled: DataFrame, stratum: str, good: str, limit: float = 0.02, level: float = 0.05) -> DataFrame:
    """Cutoffs ``(stratum, rule, cutoff)`` that reject at most ``limit`` of good documents.

    ``labelled`` has the columns of ``text_statistics`` with ``good`` 1 or 0 (null: left out).
    With probability ``1 - level`` over the labelled rows the limit holds in every stratum."""
    known = labelled.where(F.col(good).isNotNull()).select(F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), F.col(good).alias("good"), _rule_bins().alias("bins"))
    alike = known.groupBy("stratum", "bins").agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") == 0).alias("poor"))
    highest = F.struct(F.lit(TOGETHER).alias("rule"), F.array_max("bins.bin").alias("bin"))
    counts = alike.select("stratum", "good", "poor", F.explode(F.array_append("bins", highest)).alias("r")).groupBy("stratum", "r.rule", "r.bin").agg(F.sum("good").alias("good"), F.sum("poor").alias("poor"))
    rule = Window.partitionBy("stratum", "rule")
    above = rule.orderBy(F.desc("bin"))
    tried = counts.select("stratum", "rule", "bin", F.sum("good").over(above).alias("wrong"), F.sum("poor").over(above).alias("caught"), F.sum("good").over(rule).alias("n"))
    strata = alike.agg(F.greatest(F.count_distinct("stratum"), F.lit(1)).alias("n")).first()["n"]

    def passes(share: float, level: float) -> Column:
        # Beyond the expected number of rejections no test can pass, so no tail is summed there.
        return F.when(F.col("wrong") <= F.col("n") * share, binomial_tail(F.col("n"), F.col("wrong"), share) <= level / strata).otherwise(False)

    together = F.col("rule") == TOGETHER
    certain = F.when(together, passes(limit, level * TOGETHER_LEVEL)).otherwise(passes(limit / len(RULES), level * (1 - TOGETHER_LEVEL) / len(RULES)))
    allowed = tried.where((F.col("bin") > 0) & (F.col("caught") > 0)).where(certain)
    found = allowed.groupBy("stratum", "rule").agg(F.max_by("bin", F.struct("caught", "bin")).alias("cutoff"))

    rules = F.when(together, F.array(*map(F.lit, RULES))).otherwise(F.array("rule"))
    ways = found.select("stratum", together.alias("together"), F.explode(rules).alias("rule"), "cutoff")
    ways = ways.groupBy("stratum", "together").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    caught = alike.join(ways, "stratum").where(_broken(F.col("bins"), F.col("cutoffs"))).groupBy("stratum", "together").agg(F.sum("poor").alias("caught"), F.sum("good").alias("wrong"), F.first("cutoffs").alias("cutoffs"))
    best = caught.groupBy("stratum").agg(F.max_by("cutoffs", F.struct("caught", -F.col("wrong"), "together")).alias("cutoffs"))
    return best.select("stratum", F.explode("cutoffs").alias("rule", "cutoff"))


def apply_cutoffs(rows: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``passes``: false where a rule's statistic reaches its cutoff in the row's stratum."""
    per_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    joined = rows.withColumn("_stratum", F.coalesce(F.col(stratum), F.lit(""))).join(per_stratum.withColumnRenamed("stratum", "_stratum"), "_stratum", "left")
    return joined.withColumn("passes", ~_broken(_rule_bins(), F.col("_cutoffs"))).drop("_stratum", "_cutoffs")
