"""Approximate profiles stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from estatelake.plans import jobs
from estatelake.sources import landed as L
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def monthly_rows(request, spark):
    landed = data_dir(request.param)
    cols = ["echelle_geo", "code_geo", "code_parent", "annee_mois", "moy_prix_m2_apt_maison", "moy_prix_m2_appartement"]
    rows = spark.read.parquet(L.landed_path(landed, L.AREA_MONTH_STATS)).select(*cols).collect()
    return landed, rows


def _rank_window_ok(sorted_values: list[float], got: float, target_rank: int) -> bool:
    """``got`` sits at some rank within 1% of n (at least 1) of ``target_rank``."""
    n = len(sorted_values)
    tol = max(1, math.floor(0.01 * n))
    lo, hi = max(1, target_rank - tol), min(n, target_rank + tol)
    return any(sorted_values[r - 1] == got for r in range(lo, hi + 1))


def test_distinct_areas_within_five_percent(spark, monthly_rows):
    landed, rows = monthly_rows
    exact = defaultdict(set)
    for r in rows:
        if r.annee_mois is not None:
            exact[(r.echelle_geo, r.annee_mois)].add(r.code_geo)
    got = {(r.echelle_geo, r.annee_mois): r.n_areas_approx
           for r in jobs.approx_distinct_areas_by_month(spark, landed).collect()}
    assert set(got) == set(exact)
    for k, codes in exact.items():
        assert abs(got[k] - len(codes)) <= 0.05 * len(codes), (k, got[k], len(codes))


def test_price_deciles_within_one_percent_of_rank(spark, monthly_rows):
    landed, rows = monthly_rows
    values = defaultdict(list)
    for r in rows:
        if r.moy_prix_m2_apt_maison is not None:
            values[r.echelle_geo].append(r.moy_prix_m2_apt_maison)
    got = jobs.approx_price_deciles_by_level(spark, landed).collect()
    assert {(r.echelle_geo, r.decile) for r in got} == {(lvl, d) for lvl in values for d in range(1, 10)}
    for r in got:
        vals = sorted(values[r.echelle_geo])
        assert r.n_values == len(vals)
        assert _rank_window_ok(vals, r.price, math.ceil(r.decile * len(vals) / 10)), (r, len(vals))


def test_median_price_within_one_percent_of_rank(spark, monthly_rows):
    landed, rows = monthly_rows
    values = defaultdict(list)
    for r in rows:
        p = r.moy_prix_m2_appartement
        if r.echelle_geo == "commune" and p is not None and p > 0:
            values[r.code_parent].append(p)
    got = jobs.approx_median_price_by_department(spark, landed).collect()
    assert {r.code_parent for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.code_parent])
        assert r.n_values == len(vals)
        assert _rank_window_ok(vals, r.median_prix_m2_appartement, math.ceil(len(vals) / 2)), (r, len(vals))


def test_price_outliers_match_brute_force(spark, monthly_rows):
    landed, rows = monthly_rows
    by_area = defaultdict(list)
    for r in rows:
        if r.moy_prix_m2_apt_maison is not None and r.moy_prix_m2_apt_maison > 0:
            by_area[(r.echelle_geo, r.code_geo)].append(r.moy_prix_m2_apt_maison)
    median = {k: sorted(v)[math.ceil(len(v) / 2) - 1] for k, v in by_area.items()}
    expected = sorted(
        (k, p) for k, vals in by_area.items() for p in vals if p / median[k] > 5 or p / median[k] < 0.2
    )
    got = jobs.price_outliers(spark, landed).collect()
    assert sorted(((r.echelle_geo, r.code_geo), r.price) for r in got) == expected
    assert all(r.median_price == median[(r.echelle_geo, r.code_geo)] for r in got)
    assert len(got) > 0
