"""Source mixing against seat-by-seat apportionment and step-by-step sharing of targets."""

import random
import re

import pytest

from haulage.llm import mixing


def shared(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Targets by sharing anew whatever is above a source's limit."""
    full, left = {}, dict(sizes)
    while left:
        rest = sum(sizes.values()) - sum(full.values())
        level = rest / sum(weights[s] for s in left)
        over = [s for s in left if level * weights[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weights[s] for s in left}
        for s in over:
            full[s] = most * left.pop(s)
    return full


def seated(targets: dict, seats: int) -> dict:
    won = dict.fromkeys(targets, 0)
    for _ in range(seats):
        best = min(won, key=lambda s: (-targets[s] / (2 * won[s] + 1), s))
        won[best] += 1
    return won


def test_quotas_match_seat_by_seat_apportionment(spark):
    rng = random.Random(6)
    rows, expected = [], {}
    for shard in range(40):
        targets = {f"s{i}": float(rng.choice([1, 5, 5, 40, rng.randint(1, 900)])) for i in range(rng.randint(1, 12))}
        seats = rng.randint(0, 60)
        rows += [(shard, s, t, seats) for s, t in targets.items()]
        expected |= {(shard, s): n for s, n in seated(targets, seats).items()}
    found = mixing.apportion(spark.createDataFrame(rows, "shard int, source_key string, target double, seats long"))
    assert {(r.shard, r.source_key): r.quota for r in found.collect()} == expected


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    names = ["big"] * 6 + ["mid"] * 2 + ["tiny", None, "zero"]
    rows = [(i, " ".join(["wörd"] * rng.randint(1, 90)), names[i % len(names)]) for i in range(400)]
    rows = [(i, "" if s == "zero" else "a\tb" if s == "tiny" else t, s) for i, t, s in rows]
    return rows + [(7, rows[7][1], "big"), (None, "one two", "big"), (401, None, "big"), (402, "x " * 5000, "mid")]


def test_taken_words_meet_the_targets(spark, rows):
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, source string, size int, runs string")
    weights = {"big": 1, "mid": 2, "tiny": 3, "zero": 1, None: 2}
    sizes = dict.fromkeys(weights, 0)
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = shared(sizes, weights)
    mixed = mixing.mix_sources(docs, spark.createDataFrame(list(weights.items()), "source string, weight int"), shards=5)
    found = mixed.collect()
    assert sorted(map(str, found)) == sorted(map(str, mixed.collect()))
    assert len(found) == len(rows)
    taken, in_shards = dict.fromkeys(weights, 0), dict.fromkeys(range(1, 6), 0)
    for r in found:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(targets[r.source]))
        assert r.taken == sum(x.n_words for x in r.runs) <= 3 * r["size"]
        assert all(0 <= x.first_word and 0 < x.n_words <= r["size"] - x.first_word for x in r.runs)
        taken[r.source] += r.taken
        for x in r.runs:
            in_shards[x.shard] += x.n_words
    assert all(abs(taken[s] - targets[s]) <= 2 for s in weights)
    assert max(in_shards.values()) - min(in_shards.values()) <= 2


def test_sources_without_a_weight_give_nothing_and_no_rows_give_none(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("mid", 1.5)], "source string, weight double")
    taken = {(r.source, r.taken > 0) for r in mixing.mix_sources(docs, weights).collect()}
    assert taken == {("mid", True), *((s, False) for s in ("big", "tiny", "zero", None))}
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0
