"""Near-duplicate vectors, found exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.components import connected_components
from haulage.llm.tables import saved

#: Vectors of a cell that one task compares with as many others.
BLOCK_VECTORS = 2048
MOST_PIVOTS = 64


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is ``cosine`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns ``vec_id``,
    ``n_links`` (vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable by links, itself included) and ``kept`` (whether it is
    that one). Vectors link with nothing if they or their label are null, if
    they are zero, or if a component is null or not finite. Rows without an id
    return null and no links.

    Exact metric range join: on unit vectors, a cosine bound is a distance
    bound r. Every vector belongs to the cell of its nearest pivot. A partner
    in another cell lies beyond the plane halfway between the two pivots, so
    vectors within r of that plane are copied into the other cell, and each
    cell is joined by itself. Cells are cut into blocks and every two blocks
    meet once, so that no task holds more than two blocks of vectors.
    """
    spark = vectors.sparkSession
    radius = math.sqrt(2 - 2 * cosine)

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 2000):
                run = batch.slice(a, 2000)
                vectors = run.column("embedding")
                sizes = np.asarray(vectors.value_lengths())
                begins = np.cumsum(sizes) - sizes
                # A null component becomes nan.
                values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
                found: list[bytes | None] = [None] * len(run)
                for size in set(sizes.tolist()) - {0}:
                    at = np.flatnonzero(sizes == size)
                    same = values[begins[at, None] + np.arange(size)]
                    top = np.abs(same).max(axis=1)
                    usable = (0 < top) & (top < np.inf)
                    same = same[usable] / top[usable, None]
                    same /= np.sqrt(np.vecdot(same, same))[:, None]
                    for i, v in zip(at[usable], same):
                        found[i] = v.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [run.column("id"), run.column("label"), pa.array(found, pa.binary())], names=["id", "label", "unit"]
                )

    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string"), "embedding"
    )
    unit = saved(usable.mapInArrow(units, "id long, label string, unit binary").where("unit is not null"), "units")
    largest = unit.groupBy("label", F.length("unit")).count().agg(F.max("count")).first()[0] or 0
    wanted = min(MOST_PIVOTS, math.ceil(largest / BLOCK_VECTORS))
    # The pivots are a fixed number of vectors, whatever the size of the table.
    chosen = unit.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()
    pivots: dict[int, np.ndarray] = {}
    margins: dict[int, np.ndarray] = {}
    for size in {len(r.unit) for r in chosen}:
        pivots[size] = np.stack([np.frombuffer(r.unit, np.float64) for r in chosen if len(r.unit) == size])
        # How much closer in cosine a vector within r of the plane can be to its own pivot.
        margins[size] = radius * np.sqrt(np.maximum(0, 2 - 2 * pivots[size] @ pivots[size].T)) + 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, cell, home = [], [], []
            units = batch.column("unit").to_pylist()
            for size in {len(u) for u in units}:
                at = np.array([i for i, u in enumerate(units) if len(u) == size])
                own = np.stack([np.frombuffer(units[i], np.float64) for i in at])
                if size in pivots:
                    close = own @ pivots[size].T
                    nearest = close.argmax(axis=1)
                    near = close.max(axis=1, keepdims=True) - close <= margins[size][nearest]
                else:
                    nearest = np.zeros(len(own), np.int64)
                    near = np.ones((len(own), 1), bool)
                rows, cells = np.nonzero(near)
                owner.append(at[rows])
                cell.append(cells)
                home.append(cells == nearest[rows])
            take = pa.array(np.concatenate(owner))
            yield pa.RecordBatch.from_arrays(
                [c.take(take) for c in batch.columns]
                + [pa.array(np.concatenate(cell).astype(np.int32)), pa.array(np.concatenate(home))],
                names=["id", "label", "unit", "cell", "home"],
            )

    placed = unit.mapInArrow(place, "id long, label string, unit binary, cell int, home boolean").withColumn(
        "size", F.length("unit")
    )
    cells = ["label", "size", "cell"]
    blocks = placed.groupBy(*cells).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    dealt = placed.join(blocks, cells).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = dealt.select(*cells, "own", every.alias("other"), "home", "id", "unit").select(
        *cells, F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", "home", "id", "unit"
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, home, own = (np.asarray(table.column(c)) for c in ("id", "home", "own"))
        left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
        unit = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(len(ids), -1)
        # Vectors ask in their own cell only, so two copies from other cells need not meet.
        sides = [(home, own == right)] if left == right else [
            (home & (own == left), own == right), (~home & (own == left), home & (own == right))
        ]
        count, pairs = np.zeros(len(ids), np.int64), []
        for asks, answers in sides:
            x, y = np.flatnonzero(asks), np.flatnonzero(answers)
            a, b = np.nonzero(unit[x] @ unit[y].T >= cosine)
            a, b = x[a], y[b]
            other = ids[a] != ids[b]
            a, b = a[other], b[other]
            count += np.bincount(a, minlength=len(ids))
            if left != right:
                count += np.bincount(b, minlength=len(ids))
            pairs.append((ids[a], ids[b]))
        a, b = (np.concatenate(side) for side in zip(*pairs))
        # Only a spanning star per component leaves the task, however dense its links are.
        names = np.union1d(a, b)
        x, y = np.searchsorted(names, a), np.searchsorted(names, b)
        least, before = np.arange(len(names)), None
        while before is None or (least != before).any():
            before = least.copy()
            low = np.minimum(least[x], least[y])
            np.minimum.at(least, x, low)
            np.minimum.at(least, y, low)
            least = least[least]
        linked = np.zeros(len(names), np.int64)
        asked = home & (count > 0)
        linked[np.searchsorted(names, ids[asked])] = count[asked]
        return pa.table({"a": names, "b": names[least], "n": linked})

    links = saved(met.groupBy(*cells, "left", "right").applyInArrow(compare, "a long, b long, n long"), "near-vectors")
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    parts = connected_components(links.select("a", "b").where("a <> b")).withColumnRenamed("node", "vec_id")
    return (
        vectors.select("vec_id").join(counts, "vec_id", "left").join(parts, "vec_id", "left")
        .select(
            "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").cast("long").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(True)))
    )
