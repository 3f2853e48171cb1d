"""Price index and forecasts against plain calculations."""

from __future__ import annotations

import numpy as np
import pytest

from estatelake.operators.forecasts import commune_price_forecast, monthly_prices
from estatelake.operators.price_index import constant_mix_index
from estatelake.plans import jobs

SCHEMA = "code_geo string, annee_mois string, moy_prix_m2_maison double, moy_prix_m2_appartement double"


def index_of(spark, rows) -> dict:
    return {(r.type, r.annee_mois): (r.n_areas, r.indice) for r in constant_mix_index(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_index_equals_a_dense_least_squares_fit(spark):
    numbers = np.random.default_rng(7)
    rows = [(f"a{numbers.integers(30)}", f"2020-{numbers.integers(1, 10):02d}", float(numbers.uniform(500, 5000)), None) for _ in range(200)]
    rows += [("a1", None, 900.0, 1.0), ("a2", "2020-01", float("nan"), float("inf")), ("a3", "2020-02", -5.0, 0.0)]
    rows += [("b1", "2021-01", 700.0, None), ("b1", "2021-02", 800.0, None)]
    got = index_of(spark, rows)

    seen = [r for r in rows[:200]]
    months, areas = sorted({r[1] for r in seen}), sorted({r[0] for r in seen})
    design = np.array([[r[0] == a for a in areas] + [r[1] == m for m in months[1:]] for r in seen], float)
    fit = np.linalg.lstsq(design, np.log([r[2] for r in seen]), rcond=None)[0]
    want = dict(zip(months, [100.0, *100 * np.exp(fit[len(areas):])]))
    assert set(got) == {("maison", m) for m in [*months, "2021-01", "2021-02"]}
    assert {m: got["maison", m][1] for m in months} == pytest.approx(want)
    assert got["maison", "2021-01"] == got["maison", "2021-02"] == (1, None)
    assert {m: got["maison", m][0] for m in months} == {m: len({r[0] for r in seen if r[1] == m}) for m in months}

    scaled = [(a, m, p * 40 if a == "a4" and p else p, q) for a, m, p, q in rows]
    assert {k: i for k, (_, i) in index_of(spark, scaled).items()} == pytest.approx({k: i for k, (_, i) in got.items()})
    assert index_of(spark, []) == {}


def test_forecasts_beat_the_latest_price(spark, sf001):
    found = jobs.commune_price_forecast(spark, sf001).toPandas()
    assert (found.groupby("code_geo").size() == 24).all() and (found.prix_prevu > 0).all() and not found.duplicated(["code_geo", "annee_mois"]).any()
    known = found.dropna(subset=["prix_reel"])
    error = {c: np.abs(np.log(known[c] / known.prix_reel)).mean() for c in ("prix_prevu", "prix_naif")}
    assert error["prix_prevu"] <= 0.9 * error["prix_naif"]


def test_later_prices_never_change_a_forecast(spark):
    def forecasts(factor: float) -> dict:
        rows = [("commune", f"c{c}", "d" if c else None, f"{2020 + m // 12}-{m % 12 + 1:02d}", (1000.0 + 50 * c + m) * (factor if m >= 24 else 1))
                for c in range(6) for m in range(36) if c < 5 or m > 30]
        rows += [("commune", "c1", "d", "2020-13", 5.0), ("region", "c1", "d", "2020-01", 5.0), ("commune", "c1", "d", "2020-01", float("nan"))]
        frame = spark.createDataFrame(rows, "echelle_geo string, code_geo string, code_parent string, annee_mois string, moy_prix_m2_apt_maison double")
        return {(r.code_geo, r.annee_mois): (r.prix_naif, r.prix_prevu) for r in commune_price_forecast(monthly_prices(frame)).collect()}

    one, other = forecasts(1), forecasts(3)
    past = {k for k in one if k[1] < "2023"}
    assert {c for c, _ in one} == {f"c{c}" for c in range(5)} and len(past) == 60 and len(one) == 120
    assert all(one[k] == other[k] for k in past) and all(one[k] != other[k] for k in set(one) - past)
