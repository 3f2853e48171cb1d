"""A price index that shifts of sales between cheap and expensive areas don't move.

Each log price is an area's level plus a month's level, fitted by least squares.
Areas are many and months few: every area's own level is eliminated where its
rows are, which leaves one small system of equations over the months.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICES = {"maison": "moy_prix_m2_maison", "appartement": "moy_prix_m2_appartement"}
SCHEMA = "type string, annee_mois string, n_areas bigint, indice double"


def constant_mix_index(rows: DataFrame) -> DataFrame:
    """Index per property type and month of ``rows`` (100 in the type's earliest month).

    Every finite price above 0 counts once. Months are linked if an area has
    prices in both, directly or through other months; the index is NULL for
    months that aren't linked to the earliest one.
    """
    prices = F.explode(F.array(*(F.struct(F.lit(t).alias("type"), F.col(c).alias("price")) for t, c in PRICES.items())))
    seen = rows.where("annee_mois is not null").select("code_geo", "annee_mois", prices.alias("p")).where(
        "p.price > 0 and not isnan(p.price) and p.price < double('infinity')")
    monthly = seen.groupBy(F.col("p.type").alias("type"), "code_geo", "annee_mois").agg(
        F.count("*").alias("n"), F.sum(F.ln("p.price")).alias("logs"))
    areas = monthly.groupBy("type", "code_geo").agg(F.collect_list(F.struct("annee_mois", "n", "logs")).alias("months"))
    cells = areas.select("type", "months").mapInArrow(_equations, "type string, a string, b string, value double, n bigint")
    system = cells.groupBy("type", "a", "b").agg(F.sum("value").alias("value"), F.sum("n").alias("n")).toPandas()

    out = []
    for kind, cells in system.groupby("type"):
        right = cells[cells.b.isna()].sort_values("a")
        months = right.a.tolist()
        place = {m: k for k, m in enumerate(months)}
        both, matrix = cells[cells.b.notna()], np.zeros((len(months), len(months)))
        matrix[both.a.map(place), both.b.map(place)] = both.value
        out += [(kind, m, int(n), i) for m, n, i in zip(months, right.n, _index(matrix, right.value.to_numpy()))]
    return rows.sparkSession.createDataFrame(out, SCHEMA)


def _equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The areas' share of the equations over months: ``a`` and ``b`` name a cell, without ``b`` it is the right side."""
    for batch in batches:
        for kind in batch["type"].unique().to_pylist():
            lists = batch["months"].filter(pc.equal(batch["type"], kind))
            seen = lists.flatten()
            area = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            months, month = np.unique(seen.field("annee_mois").to_numpy(zero_copy_only=False), return_inverse=True)
            counts, logs = np.zeros((2, len(lists), len(months)))
            counts[area, month], logs[area, month] = seen.field("n").to_numpy(), seen.field("logs").to_numpy()
            share = counts / counts.sum(1, keepdims=True)
            matrix = np.diag(counts.sum(0)) - share.T @ counts
            right = logs.sum(0) - share.T @ logs.sum(1)
            size = len(months)
            yield pa.RecordBatch.from_pydict({
                "type": [kind] * (size + size * size),
                "a": pa.array([*months, *np.repeat(months, size)], pa.string()),
                "b": pa.array([*[None] * size, *np.tile(months, size)], pa.string()),
                "value": np.concatenate([right, matrix.reshape(-1)]),
                "n": np.concatenate([(counts > 0).sum(0), np.zeros(size * size, np.int64)])})


def _index(matrix: np.ndarray, right: np.ndarray) -> list[float | None]:
    """Solve for the months linked to the first one, whose level is 0."""
    linked, new = {0}, [0]
    while new:
        new = [k for k in np.flatnonzero((matrix[new] < 0).any(0)).tolist() if k not in linked]
        linked.update(new)
    others = sorted(linked - {0})
    levels: list[float | None] = [None] * len(right)
    levels[0] = 100.0
    if others:
        for k, level in zip(others, np.linalg.solve(matrix[np.ix_(others, others)], right[others])):
            levels[k] = float(100 * np.exp(level))
    return levels
