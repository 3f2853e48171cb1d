"""Whitening and the spectra behind it."""

from __future__ import annotations

import numpy as np
import pytest

from estatelake.llm.spectrum import Spectrum
from estatelake.llm.whitening import fitted_whitening, identity_error, whitened


def spectrum_of(vectors: np.ndarray) -> Spectrum:
    found = Spectrum.empty(vectors.shape[1])
    for x in vectors:
        found.add(x)
    return found


@pytest.mark.parametrize("kind", ["plain", "repeated", "dependent", "constant", "wide"])
def test_spectrum_equals_a_full_decomposition(kind):
    numbers = np.random.default_rng(1)
    vectors = numbers.normal(size=(5 if kind == "wide" else 60, 12)) + 1000
    if kind == "repeated":
        vectors = np.round(vectors)
    if kind == "dependent":
        vectors[:, 3], vectors[:, 7] = vectors[:, 4] - vectors[:, 5], 2
    if kind == "constant":
        vectors[:] = 5
    apart = vectors - vectors.mean(0)
    merged = spectrum_of(vectors[:20])
    merged.merge(spectrum_of(vectors[20:]))
    for found in (spectrum_of(vectors), merged):
        assert found.n == len(vectors) and np.allclose(found.mean, vectors.mean(0))
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(12), atol=1e-12)
        assert np.allclose(found.vectors * found.values @ found.vectors.T, apart.T @ apart, atol=1e-9)


def test_rows_of_all_sorts(spark):
    numbers = np.random.default_rng(3)
    good = [(k, v.tolist(), "a") for k, v in enumerate(numbers.normal(size=(50, 4)))]
    odd = [(90, None, "b"), (91, [], None), (92, [1.0, None, 2.0, 3.0], "c"), (93, [float("nan")] * 4, "c"), (94, [1.0, 2.0], "c"), (0, good[0][1], None)]
    rows = spark.createDataFrame(good + odd, "id bigint, embedding array<double>, whitened string").repartition(40)
    fitted = fitted_whitening(rows)
    assert fitted.n == 51 and len(fitted.variances) == 4 and identity_error(rows, fitted, 3) < 1e-10
    found = whitened(rows, fitted, 3).collect()
    assert len(found) == 56 and {r.id for r in found if r.whitened is None} == {90, 91, 92, 93, 94}
    places = np.array([r.whitened for r in found if r.whitened])
    assert np.allclose(places.T @ places / 51, np.eye(3))
    nothing = fitted_whitening(rows.where("id = 90"))
    assert nothing.n == 0 and {r.whitened for r in whitened(rows, nothing, 3).collect()} == {None}
