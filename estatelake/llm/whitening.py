"""Whiten embeddings: turn and scale them so that their dimensions are uncorrelated and equally spread.

Each partition keeps the eigendecomposition of its own vectors up to date with
one rank-one update per vector. The partitions' spectra are merged in rounds, by
rank-one updates again. Rounding errors of that long way don't reach the result:
one more pass over all vectors measures their covariance along the axes found,
and the small matrix that it gives turns them into the final ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from estatelake.llm.scratch import stored, unused_name
from estatelake.llm.spectrum import Spectrum

#: Spectra that one task merges in each round.
FAN_IN = 16


@dataclass
class Whitening:
    """``n`` vectors with these ``sums`` per dimension, and the components of their covariance by falling variance.

    ``components`` has one row per component; those without variance are left out.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector has entries, ``size`` of them if given, all of them finite numbers."""
    lost = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) == size if size else F.size(vector) > 0) & ~lost, F.lit(False))


def fitted_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening:
    """Learn the components of all vectors in ``column``; equal ones count as often as they stand there.

    Null and empty vectors, and those with a null or non-finite entry, are left
    out, as are vectors of another length than most have (of two equally common
    lengths, the smaller counts). Without any vector there are no components.
    Sums of whole numbers are exact while they fit 64 bits.
    """
    rows = vectors.select(vectors[column].alias("x"))
    sizes = rows.where(usable(F.col("x"))).groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    rows, size, n = rows.where(usable(F.col("x"), most["size"])), most["size"], most["n"]
    whole = rows.schema["x"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    sums = _total(rows, lambda x: x.sum(0), size, "bigint" if whole else "double")
    axes = np.linalg.qr(_merged(stored(rows.mapInArrow(_partition_spectrum(size), _STATE))).vectors)[0]

    scatter = _total(rows, lambda x: _scatter((x - sums / n) @ axes), size * size).reshape(size, size) / n
    variances, turn = np.linalg.eigh((scatter + scatter.T) / 2)
    variances, components = variances[::-1], (axes @ turn).T[::-1]
    kept = variances > size * np.finfo(float).eps * max(variances[0], 0)
    return Whitening(n, sums, variances[kept], components[kept], float(np.trace(scatter)))


def whitened(vectors: DataFrame, fitted: Whitening, most: int, column: str = "embedding", output: str = "whitened") -> DataFrame:
    """Add ``output``, each vector's place along the first ``most`` components, each with variance 1.

    It has fewer entries if there are fewer components, and is null where the
    vector is null, of another length or not finite. A column that is already
    called ``output`` is replaced.
    """
    rows = vectors.drop(output)
    scale = _scale(fitted, most)
    mean = fitted.mean
    good = unused_name(rows, "usable")
    schema = StructType([*rows.schema.fields, StructField(output, ArrayType(DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = batch[good].to_numpy(zero_copy_only=False)
            places = iter(((_matrix(batch[column].filter(batch[good]), len(mean)) - mean) @ scale).tolist())
            found = pa.array([next(places) if ok else None for ok in fit], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], output])

    return rows.withColumn(good, usable(F.col(column), len(mean)) if len(mean) else F.lit(False)).mapInArrow(run, schema)


def identity_error(vectors: DataFrame, fitted: Whitening, most: int, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity matrix, in its worst entry."""
    scale, mean = _scale(fitted, most), fitted.mean
    size = scale.shape[1]
    if not size:
        return 0.0
    rows = vectors.select(vectors[column].alias("x")).where(usable(F.col("x"), len(mean)))
    middle = _total(rows, lambda x: ((x - mean) @ scale).sum(0), size) / fitted.n
    spread = _total(rows, lambda x: _scatter((x - mean) @ scale - middle), size * size).reshape(size, size) / fitted.n
    return float(np.abs(spread - np.eye(size)).max())


def _scale(fitted: Whitening, most: int) -> np.ndarray:
    return (fitted.components[:most] / np.sqrt(fitted.variances[:most, None])).T


def _scatter(x: np.ndarray) -> np.ndarray:
    return (x.T @ x).reshape(-1)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """Sum what ``part`` gives for blocks of vectors over all rows; only one sum per partition is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = batch["x"]
                total = total + part(_matrix(x, len(x[0])))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(size, dtype=np.int32)), "value": pa.array(total)})

    cells = rows.mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toArrow().sort_by("cell")
    return found["value"].to_numpy()


_STATE = "part int, n bigint, mean array<double>, values array<double>, vectors array<double>"


def _partition_spectrum(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            for x in _matrix(batch["x"], size).astype(float) if batch.num_rows else ():
                spectrum.add(x)
        if spectrum.n:
            yield _state(TaskContext.get().partitionId(), spectrum)

    return run


def _state(part: int, spectrum: Spectrum) -> pa.RecordBatch:
    cells = (spectrum.mean, spectrum.values, spectrum.vectors.reshape(-1))
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([spectrum.n], pa.int64()), *(pa.array([c.tolist()], pa.list_(pa.float64())) for c in cells)],
        ["part", "n", "mean", "values", "vectors"])


def _spectra(states: pa.Table) -> Spectrum:
    """Merge the spectra in ``states``, in the order of their parts."""
    merged = None
    for row in states.sort_by("part").to_pylist():
        size = len(row["mean"])
        one = Spectrum(row["n"], np.array(row["mean"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))
        if merged is None:
            merged = one
        else:
            merged.merge(one)
    return merged


def _merged(states: DataFrame) -> Spectrum:
    """Merge all spectra: groups of ``FAN_IN`` in parallel until one group is left."""
    while states.count() > FAN_IN:
        states = stored(states.groupBy((F.col("part") / FAN_IN).cast("int")).applyInArrow(_merge_group, _STATE))
    return _spectra(states.toArrow())


def _merge_group(states: pa.Table) -> pa.Table:
    return pa.Table.from_batches([_state(states["part"][0].as_py() // FAN_IN, _spectra(states))])
