"""Documents worth keeping, judged by their text and by where they come from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.tables import saved
from haulage.llm.wordhash import ALPHANUMERIC, NOT_SPACE, Words, runs, words

#: Most labelled documents that the text classifier is fitted on.
TRAINING_DOCUMENTS = 20_000

_WORD_BITS = 18
_SHAPES, _LEVELS = 4, 16
_FEATURES = (1 << _WORD_BITS) + _SHAPES * _LEVELS
_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_SIGNS = ~ALPHANUMERIC & NOT_SPACE


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_features(texts: pa.Array) -> list[np.ndarray]:
    """Numbers of the features that each text has.

    These are its distinct words, hashed, and the levels of four shares: words
    that repeat the one before, distinct words, capitals and signs.
    """
    plain = words(texts, ALPHANUMERIC)
    spaced = Words(plain.data, plain.text_offsets, NOT_SPACE)
    ids = (plain.hashes >> np.uint64(64 - _WORD_BITS)).astype(np.int32)
    sets = [np.unique(ids[a:b]) for a, b in zip(plain.offsets[:-1], plain.offsets[1:])]
    again = np.zeros(len(spaced.hashes), bool)
    again[1:] = spaced.hashes[1:] == spaced.hashes[:-1]
    n_words = np.maximum(1, np.diff(spaced.offsets))
    n_bytes = np.maximum(1, np.diff(plain.text_offsets))
    shares = np.stack([
        _per_text(again, spaced.offsets) / n_words,
        np.array([len(s) for s in sets]) / np.maximum(1, np.diff(plain.offsets)),
        _per_text(_UPPER[plain.data], plain.text_offsets) / n_bytes,
        _per_text(_SIGNS[plain.data], plain.text_offsets) / n_bytes,
    ], axis=1)
    level = np.minimum(_LEVELS - 1, (np.sqrt(np.minimum(shares, 1)) * _LEVELS).astype(np.int32))
    shapes = (1 << _WORD_BITS) + np.arange(_SHAPES, dtype=np.int32) * _LEVELS + level
    return [np.concatenate([s, x]).astype(np.int32) for s, x in zip(sets, shapes)]


def fit(features: list[np.ndarray], bad: np.ndarray, keep: int = 4000, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression on the features that tell most; the last is the intercept."""
    weights = np.zeros(_FEATURES + 1)
    rate = np.clip(bad.mean() if len(bad) else 0.0, 1e-3, 1 - 1e-3)
    weights[-1] = np.log(rate / (1 - rate))
    if not 0 < bad.sum() < len(bad):
        return weights
    sizes = np.array([len(f) for f in features])
    flat, owner = np.concatenate(features), np.repeat(np.arange(len(features)), sizes)
    held = np.bincount(flat, minlength=_FEATURES)
    held_bad = np.bincount(flat[bad[owner]], minlength=_FEATURES)
    surprise = np.abs(held_bad - held * rate) / np.sqrt(held * rate * (1 - rate) + 1)
    surprise[(held < 5) & (np.arange(_FEATURES) < 1 << _WORD_BITS)] = 0
    chosen = np.zeros(_FEATURES, bool)
    chosen[np.argsort(-surprise)[:keep]] = True
    chosen &= surprise > 4
    chosen[1 << _WORD_BITS :] = True
    used = chosen[flat]
    flat, owner = flat[used], owner[used]
    slope = np.full(_FEATURES + 1, 1e-6)
    for _ in range(steps):
        score = weights[-1] + np.bincount(owner, weights[flat], len(bad))
        miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - bad
        gradient = np.append(np.bincount(flat, miss[owner], _FEATURES), miss.sum()) / len(bad)
        gradient[:-1] += 1e-5 * weights[:-1]
        slope += gradient**2
        weights -= 0.3 * gradient / np.sqrt(slope)
    return weights


def judge_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Probability that each document is unwanted, and whether to keep it.

    ``docs`` has ``doc_id``, ``text``, ``source`` (the site) and ``lang`` (its
    section). ``labels`` has ``doc_id``, ``quality`` and ``toxic``; documents
    of quality 0 and toxic ones are unwanted. A classifier of the text is fitted
    on at most :data:`TRAINING_DOCUMENTS` labelled documents, chosen by a hash of
    their id. Every document is then scored.

    Hierarchical empirical Bayes: the sites' mean scores give a prior for the
    corpus and how far sites spread around it. Each site's rate is drawn towards
    the corpus's, and each section's towards its site's, the more so the fewer
    documents it has. The section's rate then replaces the corpus's as the
    document's prior.

    Returns ``doc_id``, ``evidence`` (log odds from the text alone),
    ``site_rate``, ``section_rate``, ``unwanted`` and ``keep``. Null texts count
    as empty, null sites and sections as one of their own. Without labels of
    both kinds every document is kept.
    """
    wanted = F.expr("quality = 0 or toxic = 1").alias("bad")
    sample = (
        labels.where("doc_id is not null").select("doc_id", wanted).where("bad is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                found = [f.tobytes() for f in text_features(run.column("text"))]
                yield pa.RecordBatch.from_arrays([run.column("bad"), pa.array(found, pa.binary())], names=["bad", "features"])

    # The sample's size has a fixed bound, so it can be broadcast and its features gathered.
    rows = saved(
        docs.join(F.broadcast(sample), "doc_id").select("bad", "text").mapInArrow(features, "bad boolean, features binary"),
        "training-features",
    ).toArrow()
    weights = fit(
        [np.frombuffer(f, np.int32) for f in rows.column("features").to_pylist()],
        np.array(rows.column("bad").to_pylist(), bool),
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                found = [weights[-1] + weights[f].sum() for f in text_features(run.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [run.column("doc_id"), run.column("site"), run.column("section"), pa.array(np.clip(found, -30, 30))],
                    names=["doc_id", "site", "section", "evidence"],
                )

    scored = saved(
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("site"),
            F.coalesce("lang", F.lit("")).alias("section"), "text",
        ).mapInArrow(score, "doc_id long, site string, section string, evidence double"),
        "quality",
    )
    sections = scored.groupBy("site", "section").agg(
        F.sum(F.expr("1 / (1 + exp(-evidence))")).alias("bad"), F.count("*").alias("n")
    )
    sites = sections.groupBy("site").agg(F.sum("bad").alias("site_bad"), F.sum("n").alias("site_n"))
    mean, spread, size = sites.agg(
        F.sum("site_bad") / F.sum("site_n"),
        F.sum(F.expr("site_bad * site_bad / site_n")) / F.sum("site_n") - F.pow(F.sum("site_bad") / F.sum("site_n"), 2),
        F.avg("site_n"),
    ).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    # Spread between sites beyond what their sizes explain, as a number of documents.
    beyond = max((spread or 0.0) - mean * (1 - mean) / (size or 1), 1e-9)
    weight = min(max(mean * (1 - mean) / beyond - 1, 10.0), 1e6)
    rates = (
        sections.join(sites, "site")
        .withColumn("site_rate", (F.col("site_bad") + weight * mean) / (F.col("site_n") + weight))
        .withColumn("section_rate", (F.col("bad") + weight * F.col("site_rate")) / (F.col("n") + weight))
        .select("site", "section", "site_rate", "section_rate")
    )
    shift = F.expr("ln(section_rate / (1 - section_rate))") - float(np.log(mean / (1 - mean)))
    unwanted = 1 / (1 + F.exp(-(F.col("evidence") + shift)))
    return scored.join(rates, ["site", "section"]).select(
        "doc_id", "evidence", "site_rate", "section_rate", unwanted.alias("unwanted"), (unwanted < threshold).alias("keep")
    )
