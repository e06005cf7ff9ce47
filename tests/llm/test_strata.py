"""Stratified search against scores computed for every document and query."""

import math
import random
import re
from collections import Counter

from studyloom.llm import strata

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def expected(docs, queries, k):
    held = {i: Counter(terms(text)) for i, text in docs.items()}
    filled = [c for c in held.values() if c]
    total = sum(sum(c.values()) for c in filled)
    df = Counter(term for c in filled for term in c)
    found = set()
    for item, text in queries.items():
        scores = []
        for doc, c in held.items():
            m = 50 + (50 * sum(c.values()) * len(filled)) // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text))
                if c[t]
            )
            scores.append((-score, doc))
        best = sorted(s for s in scores if s[0])[:k]
        found |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(best)}
    return found


def corpus():
    """Made-up texts with common and rare words, repeated rows, odd signs and very unequal lengths."""
    pick = random.Random(11)
    words = [f"w{int(pick.paretovariate(0.7)) % 300}" for _ in range(5000)] + ["ÄÖ", "É", "X-9"]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 3, 10, 10, 40, 400]))) for _ in range(700)]
    return dict(enumerate(texts + texts[:40] + [None, "", "...", "W1,w2;W3\x7fé", "w5 " * 9000]))


def test_results_equal_scoring_every_document(spark, documents):
    docs = corpus()
    queries = {i: text for i, text in docs.items() if i % 25 == 0} | {-1: "nowhere", -2: None, -3: "w1"}
    asked = spark.createDataFrame([(i, text, 5) for i, text in queries.items()], "item_id bigint, text string, score int")
    for k, shard, visited in ((7, 8_000_000, 2000), (50, 500, 20)):
        strata.SHARD_POSTINGS, strata.VISITED_DOCUMENTS = shard, visited
        found = strata.top_k(documents(docs).repartition(5), asked, k, block_bytes=20_000)
        assert {tuple(row) for row in found.collect()} == expected(docs, queries, k)
    strata.SHARD_POSTINGS, strata.VISITED_DOCUMENTS = 8_000_000, 2000


def test_empty_tables_give_no_rows(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    one = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert strata.top_k(documents([]), one).count() == 0
    assert strata.top_k(documents(["a b"]), none).count() == 0
