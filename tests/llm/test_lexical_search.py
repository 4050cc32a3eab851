"""Ranked search against scoring every document."""

import random
import re
from collections import Counter

import pytest

from haulage.llm import lexical_search


def terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, k):
    docs = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    for item, text in set(items):
        weights = {t: lexical_search.term_weight(n_docs, df[t]) for t in terms(text)}
        scores = []
        for i, held in docs:
            m = 10 + 90 * sum(held.values()) * n_docs // n_terms
            scores.append((-sum(w * (10**9 * held[t] // (1000 * held[t] + 8 * m)) for t, w in weights.items()), i))
        yield from ((item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0])[:k]))


@pytest.mark.parametrize("partitions", [1, 5])
def test_best_documents_match_scoring_all(spark, partitions):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Ünï", "É", "42", "The"]
    often = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 3, "; ".join(rng.choices(words, often, k=rng.choice([1, 5, 40, 100])))) for i in range(1500)]
    docs += [(9000 + i, docs[i % 4][1]) for i in range(20)]  # copies, for equal scores
    docs += [(9100, None), (9101, ""), (9102, "?!"), (None, "w1 w2"), (0, "w5"), (9103, "W0 " * 20000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(25)]
    items += [(25, None), (26, "unseen"), (27, "w1 w1 the"), (3, "w9"), (4, items[4][1]), (None, "w0")]
    table = spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double").repartition(partitions)
    index, n_docs = lexical_search.build_index(table)
    found = lexical_search.search(index, n_docs, spark.createDataFrame(items, "item_id int, text string"), 7).collect()
    assert Counter(map(tuple, found)) == Counter(ranked(docs, items, 7))


def test_items_in_blocks_find_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 5}") for i in range(50)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a{i} b{i}") for i in range(9)], "item_id int, text string")
    index, n_docs = lexical_search.build_index(docs)
    whole = sorted(map(tuple, lexical_search.search(index, n_docs, items).collect()))
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 12)
    assert sorted(map(tuple, lexical_search.search(index, n_docs, items).collect())) == whole


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    for some, sought in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("text is null"), items)):
        assert lexical_search.search(*lexical_search.build_index(some), sought).count() == 0
