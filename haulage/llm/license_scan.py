"""License phrases and notices in documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.llm.wordhash import ALPHANUMERIC, Words, mix, runs, words


class Template(NamedTuple):
    """A text to look for. ``share`` of its word pairs must stand in a document,
    in places that are shifted against each other by at most ``slack`` words."""

    label: str
    text: str
    share: float = 1.0
    slack: int = 0


#: Phrases that name a license; they must stand word for word.
PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)
#: Opening words of common license notices.
NOTICES = tuple(
    Template(label, text, 0.7, 3)
    for label, text in (
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files, to deal in the Software without restriction"),
        ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
        ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
        ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met"),
        ("cc", "Licensed under CC BY"),
        ("cc", "This work is licensed under a Creative Commons Attribution"),
        ("reserved", "All rights reserved"),
    )
)

_END, _NONE = 0, 1  # word-pair values that no text has


def _pairs(found: Words) -> np.ndarray:
    """A value for every two consecutive words, in the place of the first."""
    following = np.append(found.hashes[1:], np.uint64(0))
    return mix(found.hashes * np.uint64(3) + mix(following)) | np.uint64(2)


def find_notices(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """Find the templates in whole texts.

    Returns ``doc_id``, ``template`` (its place in ``templates``),
    ``first_word`` (counted from 0) and ``share``, one row per place. Each
    document also has a row whose ``template`` is null and whose ``first_word``
    is the number of its words. A null text has no words.

    Diagonal voting: every pair of words is joined to the places that it has in
    templates. A pair votes for the difference of both places, at which the
    template would begin. Votes for neighbouring differences are merged, so
    that a few missing or added words do no harm, and a place stands if enough
    of the template's pairs voted for it. A pair that stands there repeatedly
    counts once. Templates need two words or more.
    """
    spark = docs.sparkSession
    own = words(pa.array([t.text for t in templates]), ALPHANUMERIC)
    values = _pairs(own).astype(np.int64)
    places = [(_END, None, 0, 1, 1.0, 0)]
    for i, (a, b) in enumerate(zip(own.offsets[:-1].tolist(), own.offsets[1:].tolist())):
        t = templates[i]
        places += [(int(values[k]), i, k - a, b - a - 1, t.share, t.slack) for k in range(a, b - 1)]
    index = spark.createDataFrame(places, "pair long, template int, at int, n int, least double, slack int")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                found = words(run.column("text"), ALPHANUMERIC)
                ends = found.offsets[1:]
                value = _pairs(found).astype(np.int64)
                value[(ends - 1)[np.diff(found.offsets) > 0]] = _NONE  # a text's last word begins no pair
                value = np.insert(value, ends, _END)
                offsets = (found.offsets + np.arange(len(found.offsets))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [run.column("doc_id"), pa.ListArray.from_arrays(offsets, value)], names=["doc_id", "pairs"]
                )

    # One bit for each of a template's pairs, in as many numbers as the longest needs.
    parts = range(max(n for _, _, _, n, _, _ in places) // 64 + 1)
    bit = F.expr("shiftleft(1L, at % 64)")
    seen = [F.bit_or(F.when(F.floor(F.col("at") / 64) == i, bit).otherwise(F.lit(0))).alias(f"seen{i}") for i in parts]

    votes = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(pairs, "doc_id long, pairs array<long>")
        .select("doc_id", F.posexplode("pairs").alias("place", "pair"))
        .join(F.broadcast(index), "pair")
        .groupBy("doc_id", "template", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.count("*").alias("votes"), F.first("n").alias("n"), F.first("least").alias("least"), F.first("slack").alias("slack"), *seen)
        .where("slack > 0 or votes = n")
    )
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.col("slack"), F.lit(True))
    return (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("place", F.sum("apart").over(order))
        .groupBy("doc_id", "template", "place")
        .agg(
            F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).alias("first_word"),
            (sum(F.bit_count(F.bit_or(f"seen{i}")) for i in parts) / F.first("n")).alias("share"),
            F.first("least").alias("least"),
        )
        .where("share >= least")
        .select("doc_id", "template", F.greatest(F.lit(0), "first_word").cast("long").alias("first_word"), "share")
    )
