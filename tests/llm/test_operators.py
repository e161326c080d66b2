"""Each corpus operator against a brute-force version, an exact round trip or known labels, on
small rows that include null, empty, repeated, tied and very long texts."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagspark.llm import decontamination, jobs, language_id, near_duplicates, packing, personal_data, quality_classifier, quality_rules, repeated_passages, secrets, token_counts
from tagspark.llm.spans import replace_spans
from tagspark.sources.state import write_state

SCHEMA = "doc_id long, text string, score string, n int"


def _words(seed, count, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies and odd cases; ``score`` and ``n`` are unrelated columns."""
    base = [_words(k, 120) for k in range(20)]
    near = [" ".join(w if k % 40 else f"x{j}" for k, w in enumerate(base[0].split())) for j in range(12)]
    texts = [None, "", " \n\t", "one", "One", "a b", *base, base[3], base[3].upper(), *near, _words(99, 30_000), "ab " * 3000, "é日本 ½ 'tis it's\n\n x" * 30, base[5][:450] + " end " + base[6]]
    rows = [(k, t, "s", k) for k, t in enumerate(texts)] + [(None, "lost id", None, None), (7, texts[7], "s", 7)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_all_pairs(docs, empty):
    got = near_duplicates.near_duplicates(docs, "doc_id", "text", shingle_words=2).collect()
    sets = {}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(r.text))
        sets[r.doc_id] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()}
    ids = sorted(i for i in sets if i is not None)
    component = {i: i for i in ids}
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = component[i], component[j]
                component = {k: min(a, b) if c in (a, b) else c for k, c in component.items()}
    assert len(got) == docs.count()
    for r in got:
        assert (r.component_id, r.n_shingles) == (component.get(r.doc_id), len(sets[r.doc_id]))
    assert near_duplicates.near_duplicates(empty, "doc_id", "text").count() == 0


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    """A group of near copies, with a chain of texts that each share two thirds with the next."""
    spark, words = docs.sparkSession, _words(7, 1500).split()
    chain = [(100 + k, " ".join(words[20 * k : 20 * k + 100]), "s", k) for k in range(70)]
    near = [(200 + k, " ".join(words[:k] + ["y"] + words[k + 1 : 100]), "s", k) for k in range(0, 90, 3)]
    table = docs.union(spark.createDataFrame(chain + near, SCHEMA)).cache()
    want = {tuple(r) for r in near_duplicates.near_duplicates(table, "doc_id", "text", shingle_words=2).collect()}
    second = []
    dealt = near_duplicates._dealt
    monkeypatch.setattr(near_duplicates, "_dealt", lambda members: second.append(members.count()) or dealt(members))
    monkeypatch.setattr(near_duplicates, "LEAST_SHINGLES", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 900)
    assert {tuple(r) for r in near_duplicates.near_duplicates(table, "doc_id", "text", shingle_words=2).collect()} == want
    assert len(second) == 2 and len({c for i, _, c in want if i and i >= 200}) == 1


@pytest.mark.parametrize("common", [1000, 1])
def test_repeated_passages_equal_counting_all_strings(docs, empty, monkeypatch, common):
    """With a low limit the most common cells and strings are spread over tasks."""
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    counts = Counter(b[s : s + 400] for _, b in rows for s in range(len(b) - 399))
    want = Counter()
    for i, b in rows:
        runs = []
        for s in range(len(b) - 399):
            if counts[b[s : s + 400]] > 1:
                if runs and s <= runs[-1][1]:
                    runs[-1][1] = s + 400
                else:
                    runs.append([s, s + 400])
        want[i, len(b), tuple(map(tuple, runs))] += 1
    got = repeated_passages.repeated_passages(docs, "doc_id", "text").collect()
    assert Counter((r.doc_id, r.n_bytes, tuple((s.start, s.end) for s in r.spans)) for r in got) == want
    assert repeated_passages.repeated_passages(empty, "doc_id", "text").count() == 0


def test_text_without_its_repeated_passages(spark):
    """The text is what is left of the words around a passage that two documents share; others stay whole."""
    shared = " ".join(f"é{n * n}" for n in range(120))
    rows = [(1, f"one {shared} two"), (2, f"2 {shared}!"), (3, "ein größerer Text"), (4, None)]
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    # The space before the passage stands in both texts.
    assert dict(got.select("doc_id", "text").collect()) == {1: "one two", 2: "2!", 3: "ein größerer Text", 4: ""}


def test_benchmark_hits_equal_window_search(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [("i1", " ".join(texts[8].split()[10:40])), ("i2", "ONE"), ("i3", None), ("i4", "!!"), ("i1", "a, B"), (None, "ab")]
    windows = decontamination.benchmark_windows(spark.createDataFrame(items, "item string, body string"), "item", "body")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    known = {tuple(words(t)[k : k + 10]): i for i, t in items if i and t for k in range(max(len(words(t)) - 9, 1)) if words(t)}
    for r in docs.select("doc_id", decontamination.benchmark_hits("text", windows).alias("f")).collect():
        w, hit, found = words(texts[r.doc_id]), set(), set()
        for window, item in known.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        assert (r.f.n_words, r.f.n_hit, r.f["items"]) == (len(w), len(hit), sorted(found))
        assert sum(len(words(texts[r.doc_id][s.start : s.end])) for s in r.f.spans) == len(hit)


def test_large_benchmarks_are_searched_in_parts(spark, docs, monkeypatch):
    words = docs.where("doc_id = 8").first().text.split()
    # Windows that overlap, that follow word on word, and that stand apart.
    items = [(f"i{k % 7}", " ".join(words[a : a + n])) for k, (a, n) in enumerate([(0, 12), (5, 12), (17, 10), (27, 3), (40, 30), (60, 15), (90, 2), (93, 1)])] + [("i9", "one"), (None, "ab"), ("i8", None)]
    benchmark = spark.createDataFrame(items, "item string, body string")
    search = lambda: sorted(map(repr, decontamination.find_benchmark_hits(docs, "text", benchmark, "item", "body").collect()))
    whole = search()
    monkeypatch.setattr(decontamination, "PART_CHARACTERS", 100)
    assert search() == whole and any("first_word=" in row for row in whole)


def test_packing_keeps_every_token_and_wastes_little(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts that hold the vocabulary's added token, whole and in part.
    marked = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>'s", "x'<|endoftext|>  \n", "é日本<|endoftext|>é <|endoftext", "|> it's <|endof<|endoftext|>text|>", "one <|endoftext|> two " * 900]
    docs = docs.union(docs.sparkSession.createDataFrame([(1000 + k, t, "s", k) for k, t in enumerate(marked)], SCHEMA).coalesce(1))
    pieces = docs.select("doc_id", F.explode(packing.token_pieces("text", path)).alias("p")).select("doc_id", "p.*")
    got = packing.pack(pieces, "doc_id", docs.count()).toPandas().sort_values(["sequence_id", "offset"])
    ids = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4") for r in docs.collect()}
    for r in got[got.doc_id.notna()].itertuples():
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length]) == r.ids_crc32
    by = got.groupby("sequence_id")["length"]
    assert by.sum().max() <= 1024 and (got["offset"] == by.cumsum() - got["length"]).all()
    assert by.ngroups <= -(-got["length"].sum() // 1024) + 2
    none = empty.select("doc_id", F.explode(packing.token_pieces("text", path)).alias("p")).select("doc_id", "p.*")
    assert packing.pack(none, "doc_id", 0).count() == 0


def test_token_files_are_read_in_blocks(spark, tmp_path, monkeypatch):
    files = {"a": [5, 6, 0, 0, 7], "b": [0] * 4, "c": [], "d": list(range(1, 30)) + [0, 3, 0]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    want = set()
    for name, ids in files.items():
        start, n = 0, 0
        for k, x in enumerate(ids):
            if x == 0:
                want.add((name, n, start, k - start, True))
                start, n = k + 1, n + 1
        if start < len(ids):
            want.add((name, n, start, len(ids) - start, False))
    for size in (1, 3, 100):
        got = token_counts.document_lengths(spark, str(tmp_path), 0, block_tokens=size).collect()
        assert {(os.path.basename(r.file), *r[1:]) for r in got} == want and len(got) == len(want)
    # Several tasks search one file, and each writes what it finds.
    written = []
    monkeypatch.setattr(token_counts, "write_state", lambda *given: written.append(write_state(*given)) or written[-1])
    token_counts.document_lengths(spark, str(tmp_path / "d"), 0, block_tokens=1)
    assert len(written[0].inputFiles()) > 1


def test_text_statistics(docs):
    for r in quality_rules.text_statistics(docs, "text", ["doc_id", "text"]).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        seen = Counter(runs)
        again = {k + j for k, run in enumerate(runs) if seen[run] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))


def test_cutoffs_hold_the_limit(spark):
    good = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, lang string, good int"
    # Four wrong rejections in 4000 refute a share of 0.5 % at a rule's part of the level.
    rows = [(100, 500, 0 if k % 1000 else 90, 10, 0, 0, "en", 1) for k in range(4000)] + [(100, 500, 50, 10, 0, 0, "en", 0)] * 300 + [(100, 500, 99, 10, 0, 0, "xx", 0)] * 9
    table = spark.createDataFrame(rows, good)
    cutoffs = quality_rules.fit_cutoffs(table, "lang", "good")
    judged = quality_rules.apply_cutoffs(table, cutoffs, "lang").groupBy("lang", "good").agg(F.avg(F.col("passes").cast("int")).alias("kept")).collect()
    kept = {(r.lang, r.good): r.kept for r in judged}
    assert kept["en", 1] >= 0.98 and kept["en", 0] == 0 and kept["xx", 0] == 1
    # 230 good labels in each of four languages are enough, 150 are not.
    for labels, share in ((230, 0), (150, 1)):
        few = spark.createDataFrame([(100, 500, 0, 10, 0, 0, lang, 1) for lang in "abcd" for _ in range(labels)] + [(100, 500, 60, 10, 0, 0, lang, 0) for lang in "abcd"], good)
        judged = quality_rules.apply_cutoffs(few, quality_rules.fit_cutoffs(few, "lang", "good"), "lang")
        assert {(r.good, r.passes) for r in judged.collect()} == {(1, True), (0, bool(share))}
    # Good texts often repeat lines here, which must not hold back the cutoff for symbols.
    mixed = spark.createDataFrame([(100, 500, 0, 10, 9 * (k % 2), 0, "en", 1) for k in range(3000)] + [(100, 500, 20, 10, 0, 0, "en", 0)] * 9, good)
    assert [tuple(r) for r in quality_rules.fit_cutoffs(mixed, "lang", "good").collect()] == [("en", "symbols", 5)]
    tail = spark.range(1).select(quality_rules.binomial_tail(F.lit(20), F.lit(3), 0.1).alias("p")).first().p
    assert tail == pytest.approx(0.8670467, abs=1e-6)


def test_secrets_and_random_strings(spark):
    # All of these credentials are made up for the test.
    r = random.Random(4)
    secret = lambda: "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(32))
    labelled = spark.createDataFrame([(secret(), True) for _ in range(200)] + [(w, False) for w in "configuration applicationserver documentation internationalization responsibility characteristics".split() * 30], "value string, random boolean")
    ratios = secrets.fit_log_ratios(labelled)
    new = secret()
    rows = [(1, f"é token: abcdefgh1 and {new}", "x"), (2, None, "x"), (3, "internationalizationapplicationserver password=short", "x")]
    table = spark.createDataFrame(rows, "id int, text string, base string")
    got = {x.id: x.s for x in secrets.find_secrets(table, "text", ["id"], ratios).select("id", secrets.span_text("spans").alias("s")).collect()}
    assert got == {1: f"assign:2:18,random:23:{23 + len(new)}", 2: "", 3: ""}


def test_personal_data(spark):
    # Made-up contact data.
    field = personal_data.train()
    text = "Ünal: ann@post.example, call (212) 555-0199 or +1 (212) 555-0147 from 10.1.2.3 in 2019"
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "id int, text string").withColumn("f", personal_data.personal_data("text", field))
    got = {r.id: r for r in table.withColumn("spans", F.col("f.merged")).withColumn("masked", replace_spans("text", "spans", F.lit("#"))).collect()}
    assert [personal_data.KINDS[s.kind] for s in got[1].f.base] == ["email", "ip", "phone"]
    assert got[1].masked == "Ünal: #, call # or # from # in 2019"
    assert got[2].f.spans == [] and got[2].masked is None and got[3].masked == ""
    assert personal_data.pattern_spans("1" * 200_000 + "@" + "a" * 200_000) is not None


def test_addresses_equal_the_plain_pattern():
    address = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    r = random.Random(6)
    for _ in range(20_000):
        text = "".join(r.choices("a1.@- _é", k=r.randrange(30)))
        assert [s[1:] for s in personal_data.pattern_spans(text) if s[0] == 0] == [m.span() for m in address.finditer(text)], text
    # Time grows with the length, not with its square.
    start = time.perf_counter()
    assert personal_data.pattern_spans("a@ " * 2_000_000) == []
    assert time.perf_counter() - start < 60


def test_classifiers_on_held_out_texts(spark, docs, empty):
    rows = [(k, _words(k, 60, "abcde") if k % 2 else _words(k, 60, "vwxyz"), k % 2, "ab" if k % 2 else "vz") for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int, lang string")
    train, test = table.where("doc_id < 300"), table.where("doc_id >= 300")
    model = quality_classifier.fit(train, "text", "label", metadata=["lang"])
    assert test.where((quality_classifier.quality_score(model, "text", ["lang"]) >= 0.5).cast("int") != F.col("label")).count() == 0
    # Equal texts, of which only the recorded length tells good from poor.
    sized = spark.createDataFrame([(k, "same words", 5000 if k % 2 else 50, k % 2) for k in range(400)] + [(400, "same words", None, 1)], "doc_id long, text string, n_chars long, quality int")
    scores = jobs.with_quality(sized.drop("quality"), sized.select("doc_id", "quality")).join(sized.select("doc_id", "quality"), "doc_id")
    assert scores.where("doc_id < 400 AND (score >= 0.5) <> (quality = 1)").count() == 0
    network = language_id.fit(train, "text", "lang")
    assert test.where(language_id.predict_language(network, "text")["lang"] != F.col("lang")).count() <= 2
    scored = docs.select("text", quality_classifier.quality_score(model, "text").alias("q"), language_id.predict_language(network, "text").alias("l")).collect()
    assert all(0 <= r.q <= 1 and 0 <= r.l.score <= 1 and (r.l.lang == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in scored)
    nothing = empty.withColumn("label", F.lit(1)).withColumn("lang", F.lit("x"))
    assert docs.select(quality_classifier.quality_score(quality_classifier.fit(nothing, "text", "label"), "text").alias("q")).where("q <> 0.5").count() == 0
    assert docs.where(language_id.predict_language(language_id.fit(nothing, "text", "lang"), "text")["lang"] != "und").count() == 0
