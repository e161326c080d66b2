"""Conversation repair, ranked search and the language model against plain versions on small rows."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from tagspark.llm import conversations, language_model, ranked_search

# Texts made up for the tests, odd ones included.
TEXTS = [None, "", " \n\t", "one", "One one two", "a b a b a b c", "ünï ½ A! a", "x\x00y ,", *[" ".join(random.Random(k).choices("abcdefgh", k=5 + 9 * k)) for k in range(25)]]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "s", k) for k, t in enumerate(TEXTS)] + [(None, "one lost id", None, None), (12, TEXTS[12], "s", 1), (900, "long " * 60_000, "s", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, rank int").repartition(4)


def _cheapest(pattern, roles):
    """All ways to edit a few turns, tried one by one: least cost, then least string of edits."""
    best = None
    for edits in product("KRD", repeat=len(pattern)):
        # Inserts are tried at every gap, at most two in a row: more never pay.
        for inserts in product(range(3), repeat=len(pattern) + 1):
            if best and 2 * sum(inserts) > best[0]:
                continue
            for put in product("ua", repeat=edits.count("R") + sum(inserts)):
                put, cost, audit, left = list(put), 0, "", []
                for k in range(len(pattern) + 1):
                    for _ in range(inserts[k]):
                        left.append((put.pop(0), None))
                        cost, audit = cost + 2, audit + "I"
                    if k == len(pattern):
                        break
                    audit += edits[k]
                    if edits[k] == "D":
                        cost += 3
                    elif pattern[k] == "d":
                        cost = 99
                    else:
                        left.append((roles[k] if edits[k] == "K" else put.pop(0), k))
                        cost += (0 if edits[k] == "K" else 2) + pattern[k].isupper()
                if cost < 99 and re.fullmatch("(s?(ua)+)?", "".join(r for r, _ in left)):
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_edits_equal_all_ways_of_editing():
    rnd = random.Random(3)
    for pattern in ["", "u", "a", "d", "X", "ua", "sS", "uu", "dau", *("".join(rnd.choices("suaxdSUA", k=3)) for _ in range(40))]:
        assert conversations.cheapest_edits(pattern, 0, (0, 3))[:2] == _cheapest(pattern, [c.lower() for c in pattern]), pattern


def test_long_conversations_are_repaired_in_blocks(spark, monkeypatch):
    # Made-up turns with faults of all kinds.
    rnd = random.Random(8)
    rows = [(c, rnd.choice([None, *range(40)]), rnd.choice(["user", "assistant", "system", "tool", None, ""]), rnd.choice(["Yes.", "no", " ", None, "Why?\n", "é!", "ok."]), "x") for c in (1, 2, None) for _ in range(60)]
    rows += [(4, None, "user", "Hi.", None), (4, None, "assistant", "Hello.", None), (5, 3, "user", "Hi.", "x"), (5, 7, "assistant", "Hello", "x"), (5, 9, "user", "Hi.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    whole = {r[0]: tuple(r[1:]) for r in conversations.repair_conversations(table).collect()}
    # Equal numbers are read by role, so the assistant comes first here.
    assert whole[4][:6] == (0, 0, 0, 0, 0, 4) and whole[4][6] == "IKKI"
    hello = hashlib.sha256(b"user:Hi.\nassistant:Hello").hexdigest()
    assert whole[5] == (4, 0, 1, 1, 0, 4, "KKD", hello)
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 4)
    assert {r[0]: tuple(r[1:]) for r in conversations.repair_conversations(table).collect()} == whole
    assert conversations.repair_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("postings, first_read, characters", [(2_000_000, 128, 5_000_000), (40, 1, 30)])
def test_search_equals_scoring_all_documents(spark, docs, monkeypatch, postings, first_read, characters):
    """The small sizes give many segments, reads and parts of the queries."""
    monkeypatch.setattr(ranked_search, "SEGMENT_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "FIRST_READ", first_read)
    monkeypatch.setattr(ranked_search, "PART_CHARACTERS", characters)
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(t))
    queries = [("q1", "A b!"), ("q1", "one"), ("q2", None), ("q3", "h g f e d c b a"), (None, "½ long"), ("q4", "unheard"), ("q5", "c")]
    rows = [(r.doc_id, Counter(terms(r.text))) for r in docs.collect()]
    rows = [(i, c) for i, c in rows if c]
    total, length = len(rows), sum(sum(c.values()) for _, c in rows)
    weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in c for _, c in rows) + 1)))
    want = Counter()
    for q in {q for q, _ in queries}:
        asked = {t for i, text in queries if i == q for t in terms(text)}
        score = lambda c: sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * (10 + 90 * sum(c.values()) * total // length))) for t in asked if t in c)
        best = sorted((-score(c), i is not None, i or 0) for i, c in rows if score(c) > 0)[:10]
        want.update((q, n, i if known else None, -s) for n, (s, known, i) in enumerate(best, 1))
    table = spark.createDataFrame(queries, "rank string, text string")
    got = ranked_search.rank_documents(docs, "doc_id", "text", table.withColumnRenamed("rank", "item"), "item", "text")
    assert Counter(map(tuple, got.collect())) == want and len(want) > 20
    assert ranked_search.rank_documents(docs.limit(0), "doc_id", "text", table, "rank", "text").count() == 0


def _plain_model(texts):
    """Log10 probability of tokens by the same model, from plain counts."""
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", _lower(t)), None] for t in texts]
    pairs = Counter(p for w in tokens for p in zip(["", *w], w))
    contexts = Counter(b for _, b in pairs)

    def discounts(counts):
        n = Counter(counts)
        if min(n[k] for k in (1, 2, 3, 4)) == 0:
            return [0, 0.5, 1, 1.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0), k) for k in (1, 2, 3))]

    of_pair, of_word = discounts(pairs.values()), discounts(contexts.values())
    unseen = sum(of_word[min(k, 3)] for k in contexts.values()) / len(pairs)

    def chance(before, token):
        lower = (contexts[token] - of_word[min(contexts[token], 3)]) / len(pairs) + unseen / (len(contexts) + 1)
        after = {b: k for (a, b), k in pairs.items() if a == before}
        if not after:
            return lower
        count = after.get(token, 0)
        return (count - of_pair[min(count, 3)] + sum(of_pair[min(k, 3)] for k in after.values()) * lower) / sum(after.values())

    return lambda words: sum(math.log10(chance(a, b)) for a, b in zip(["", *words], [*words, None])), chance, contexts


@pytest.mark.parametrize("part_bytes, chunk", [(16 << 20, 6_000_000), (200, 300)])
def test_language_model_equals_plain_counts(spark, docs, monkeypatch, part_bytes, chunk):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", chunk)
    train = docs.where("doc_id % 3 <> 0 AND doc_id <> 900")
    model = language_model.fit(train, "text")
    texts = [r.text for r in train.collect()]
    log_chance, chance, known = _plain_model(texts)
    assert sum(chance("a", t) for t in [*known, "unheard"]) == pytest.approx(1)
    single = Counter(t for text in texts for t in [*re.findall(r"[^\x20\x09-\x0D]+", _lower(text)), None])
    for r in docs.select("doc_id", "text", language_model.text_scores(model, "text").alias("f")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(r.text))
        assert (r.f.n_tokens, r.f.n_known) == (len(words) + 1, sum(single[w] > 0 for w in [*words, None]))
        assert r.f.base_score == pytest.approx(sum(math.log10((single[w] + 1) / (sum(single.values()) + len(single) + 1)) for w in [*words, None]))
        if r.doc_id != 900:
            assert r.f.score == pytest.approx(log_chance(words))
    nothing = language_model.fit(docs.limit(0), "text")
    assert {r.f.score for r in docs.select(language_model.text_scores(nothing, "text").alias("f")).collect()} == {0}
