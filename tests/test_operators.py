"""Operators on small hand-made inputs whose answers were worked out by hand.

The CSV texts below are made up for the tests: messy headers, short and
lettered codes, missing-value tokens, quoting, rows of other levels.
"""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from estatelake.functions.codes import zero_pad_code
from estatelake.functions.measures import percent_change, round_measure
from estatelake.operators import curation, reports, revisions, staging
from estatelake.sources.csv_files import csv_scan

MONTHLY_DIRTY = (
    " Code Geo ,Libellé-Geo,Échelle Geo,Année-Mois,nb_ventes_maison,nb_ventes_appartement,"
    "moy_prix_m2_maison,moy_prix_m2_appartement,moy_prix_m2_apt_maison\n"
    "1,Ain,departement,2024-01,10,5.0,2000,3000,2300\n"
    "1,Ain,departement,2024-02,20,,2100,,2101\n"
    "2A,Corse-du-Sud,departement,2024-01,3,7,4001,5000,4700\n"
    "2A,,departement,2024-02,NA,NA,,,\n"
    "75,Paris,departement,2024-01,,35,,10000,10000\n"
    '971,"Guadeloupe, ""DOM""",departement,2024-02,4,2,2500,3500,2200.6\n'
    "75056,Paris,commune,2024-01,,35,,10000,10000\n"
    "13,Bouches-du-Rhône,Departement,2024-01,9,9,1,1,1\n"
)

AGGREGATED_SMALL = (
    "code_geo,echelle_geo,nb_ventes_whole_appartement,nb_ventes_whole_maison,"
    "moy_prix_m2_whole_appartement,moy_prix_m2_whole_maison,Extra-Col\n"
    "9,departement,12,,1500.5,,x\n"
    "974,departement,3,4,2800,2600,\n"
    "09122,commune,1,1,1400,1300,y\n"
)


def _csv(tmp_path, name, text, bom=False):
    path = tmp_path / name
    path.write_text(("\ufeff" if bom else "") + text, encoding="utf-8")
    return str(path)


@pytest.fixture(params=[False, True], ids=["no_bom", "bom"])
def staged_dirty(request, spark, tmp_path):
    raw = csv_scan(spark, _csv(tmp_path, "monthly.csv", MONTHLY_DIRTY, bom=request.param))
    return staging.stage_monthly_rows(raw)


def test_staging_of_dirty_csv(staged_dirty):
    rows = sorted((r.code_departement, r.date_mutation, r.libelle_geo) for r in staged_dirty.collect())
    assert [r[0] for r in rows] == ["01", "01", "2A", "2A", "75", "971"]
    fourth = staged_dirty.where((F.col("code_departement") == "2A") & (F.col("date_mutation") == "2024-02")).first()
    assert fourth.libelle_geo == "0"
    assert (fourth.nb_ventes_maison, fourth.nb_ventes_appartement, fourth.valeur_fonciere_moyenne) == (0, 0, 0.0)
    assert staged_dirty.schema["nb_ventes_appartement"].dataType.typeName() == "long"


def test_national_trends(staged_dirty):
    got = {r.date_mutation: r for r in curation.monthly_trends(staged_dirty).collect()}
    jan, feb = got["2024-01"], got["2024-02"]
    assert (jan.nb_mutations, jan.nb_ventes_appartement, jan.nb_ventes_maison) == (60, 47, 13)
    assert math.isclose(jan.valeur_fonciere_moyenne, 5666.6666667, rel_tol=1e-9)
    assert (feb.nb_mutations, feb.nb_ventes_appartement, feb.nb_ventes_maison) == (26, 2, 24)
    assert math.isclose(feb.valeur_fonciere_moyenne, 1433.8666667, rel_tol=1e-9)


def test_department_totals_rank_and_label(staged_dirty):
    got = [tuple(r) for r in curation.department_totals(staged_dirty).collect()]
    assert got == [
        ("01", 35, 5, 30, "Ain"),
        ("75", 35, 35, 0, "Paris"),
        ("2A", 10, 7, 3, "Corse-du-Sud"),
        ("971", 6, 2, 4, 'Guadeloupe, "DOM"'),
    ]


def test_reports_on_dirty_rows(staged_dirty):
    assert tuple(reports.period_covered(staged_dirty).first()) == ("2024-01", "2024-02")
    assert tuple(reports.mean_price_by_type(staged_dirty).first()) == (3833.0, 2834.0)
    vol = [tuple(r) for r in reports.top_departments_by_volume(staged_dirty).collect()]
    assert vol == [("01", 35), ("75", 35), ("2A", 10), ("971", 6)]
    price = [tuple(r) for r in reports.top_departments_by_price(staged_dirty).collect()]
    # 2200.5 rounds up to 2201, and the sort is on the rounded value.
    assert price == [("75", 10000.0), ("2A", 2350.0), ("01", 2201.0), ("971", 2201.0)]


def test_mean_price_by_type_of_nothing(spark):
    empty = spark.createDataFrame([], "prix_m2_moyen_appartement double, prix_m2_moyen_maison double")
    assert tuple(reports.mean_price_by_type(empty).first()) == (None, None)


def _series(spark, skip=None):
    rows = []
    for i in range(15):
        month = f"{2023 + i // 12}-{i % 12 + 1:02d}"
        if month == skip:
            continue
        price = 0.0 if month == "2023-02" else 1000.0 + 10 * i
        rows.append(("01", month, price))
    return spark.createDataFrame(rows, "code_departement string, date_mutation string, valeur_fonciere_moyenne double")


def test_year_over_year_complete_series(spark):
    got = {r.date_mutation: tuple(r)[1:] for r in reports.price_year_over_year(_series(spark)).collect()}
    assert len(got) == 12
    assert got["2024-03"] == (1140.0, 1020.0, 11.76)
    assert got["2024-02"] == (1130.0, 0.0, None)
    assert got["2024-01"] == (1120.0, 1000.0, 12.0)
    assert sum(1 for v in got.values() if v[1] is None) == 9


def test_year_over_year_counts_rows_not_months(spark):
    got = {r.date_mutation: tuple(r)[1:] for r in reports.price_year_over_year(_series(spark, skip="2023-06")).collect()}
    assert got["2024-03"] == (1140.0, 0.0, None)
    assert got["2024-02"] == (1130.0, 1000.0, 13.0)
    assert got["2024-01"] == (1120.0, None, None)


def test_newest_first_order(spark):
    months = [r.date_mutation for r in reports.price_year_over_year(_series(spark)).collect()]
    assert months == sorted(months, reverse=True)


def test_aggregated_staging(spark, tmp_path):
    raw = csv_scan(spark, _csv(tmp_path, "aggregated.csv", AGGREGATED_SMALL))
    staged = staging.stage_aggregated_rows(raw)
    assert staged.columns[-1] == "extra_col"
    got = sorted(tuple(r) for r in staged.collect())
    assert got == [
        ("09", "departement", 12, 0, 1500.5, 0.0, "x"),
        ("974", "departement", 3, 4, 2800.0, 2600.0, "0"),
    ]


def test_scalar_functions(spark):
    df = spark.createDataFrame([("1",), ("01",), ("2A",), ("971",), (None,)], "c string")
    assert [r[0] for r in df.select(zero_pad_code("c")).collect()] == ["01", "01", "2A", "971", None]
    nums = spark.createDataFrame([(2.5,), (-2.5,), (None,)], "x double")
    assert [r[0] for r in nums.select(round_measure("x", 0)).collect()] == [3.0, -3.0, None]
    pairs = spark.createDataFrame([(110.0, 100.0), (0.0, 100.0), (5.0, 0.0), (5.0, None)], "c double, p double")
    assert [r[0] for r in pairs.select(percent_change("c", "p")).collect()] == [10.0, -100.0, None, None]


def test_rename_refuses_duplicates(spark):
    df = spark.createDataFrame([(1, 2)], "code_geo int, code_departement int")
    with pytest.raises(ValueError, match="clash"):
        staging.rename_present(df, staging.MONTHLY_RENAMES)


def test_drift_no_level_column(spark, tmp_path):
    text = "\n".join(",".join(f for i, f in enumerate(line.split(",")) if i != 2) for line in
                     MONTHLY_DIRTY.replace('"Guadeloupe, ""DOM"""', "Guadeloupe").splitlines()) + "\n"
    staged = staging.stage_monthly_rows(csv_scan(spark, _csv(tmp_path, "nolevel.csv", text)))
    assert staged.count() == 8


def test_drift_counts_absent(spark):
    only_flats = spark.createDataFrame([("01", "2024-01", 5), ("01", "2024-02", 7)],
                                       "code_departement string, date_mutation string, nb_ventes_appartement long")
    trends = curation.monthly_trends(only_flats)
    assert "nb_ventes_maison" not in trends.columns
    assert sorted(tuple(r)[:2] for r in trends.collect()) == [("2024-01", 5), ("2024-02", 7)]
    neither = spark.createDataFrame([("01", "2024-01")], "code_departement string, date_mutation string")
    assert curation.department_totals(neither).first().nb_mutations == 0


def test_drift_total_supplied_is_kept(spark):
    df = spark.createDataFrame([("01", "2024-01", 1, 1, 99)],
                               "code_departement string, date_mutation string, nb_ventes_maison long, "
                               "nb_ventes_appartement long, nb_mutations long")
    assert curation.monthly_trends(df).first().nb_mutations == 99


def test_grand_totals_agree(spark, sf001):
    from estatelake.plans import jobs

    staged = jobs._staged(spark, sf001)
    a = curation.monthly_trends(staged).agg(F.sum("nb_mutations")).first()[0]
    b = curation.department_totals(staged).agg(F.sum("nb_mutations")).first()[0]
    c = staged.agg(F.sum(F.col("nb_ventes_maison") + F.col("nb_ventes_appartement"))).first()[0]
    assert a == b == c


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from estatelake.plans import jobs

    staged = jobs._staged(spark, sf001)
    one = sorted(tuple(r) for r in reports.department_year_over_year(staged.coalesce(1)).collect())
    many = sorted(tuple(r) for r in reports.department_year_over_year(staged.repartition(13)).collect())
    assert one == many


def test_missing_months_handles_gaps_edges_and_filled_months(spark):
    df = spark.createDataFrame(
        [("01", "2024-01"), ("01", "2024-04"), ("02", "2024-02"), ("03", "0"), ("02", "0"), (None, "2024-05")],
        "code_departement string, date_mutation string",
    )
    got = sorted(tuple(r) for r in reports.missing_months(df).collect())
    expected = [("01", "2024-02"), ("01", "2024-03"), ("01", "2024-05"),
                ("02", "2024-01"), ("02", "2024-03"), ("02", "2024-04"), ("02", "2024-05")]
    expected += [("03", f"2024-0{m}") for m in range(1, 6)]
    assert got == sorted(expected)


def test_csv_export_round_trip(spark, tmp_path):
    from estatelake.sources.csv_files import BOM, csv_sink, read_export

    # Made-up rows for the test: spaces, empty strings, NULLs, commas and quotes.
    rows = [(" 2024-01 ", 1, 2, 3, 1.5), ("", 0, None, 4, None), ('a,"b"', 5, 6, 7, 2200.6), (None, 8, 9, 10, -0.25)]
    schema = "date_mutation string, nb_mutations long, nb_ventes_appartement long, nb_ventes_maison long, " \
             "valeur_fonciere_moyenne double"
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "export")
    csv_sink(df, out, bom=True, single_file=True, order_by=("nb_mutations",))
    part = [p for p in (tmp_path / "export").iterdir() if p.name.startswith("part-")][0]
    text = part.read_text(encoding="utf-8")
    assert text.startswith(BOM + "date_mutation,nb_mutations,")
    assert text.splitlines()[1:] == ['"",0,,4,', '" 2024-01 ",1,2,3,1.5', '"a,""b""",5,6,7,2200.6', ",8,9,10,-0.25"]
    back = read_export(spark, out, dict(zip(df.columns, ["string", "bigint", "bigint", "bigint", "double"])))
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_scale_settings():
    from estatelake.settings import MB, scale_settings

    small = scale_settings(10 * MB)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_settings(100 * 1024**4)
    assert big["spark.sql.shuffle.partitions"] == "200000"
    mid = scale_settings(1024**4)
    assert mid["spark.sql.shuffle.partitions"] == str(1024**4 // (256 * MB))


def test_null_code_is_its_own_group_and_sorts_last_on_ties(spark):
    # Made-up staged rows for the test: a NULL code tied with a real one.
    df = spark.createDataFrame(
        [("01", 5, 5, 100.0), (None, 5, 5, 100.0), ("02", 1, 0, 300.0), (None, 0, 0, 100.0)],
        "code_departement string, nb_ventes_maison long, nb_ventes_appartement long, valeur_fonciere_moyenne double",
    )
    assert [tuple(r) for r in reports.top_departments_by_volume(df).collect()] == [("01", 10), (None, 10), ("02", 1)]
    assert [tuple(r) for r in reports.top_departments_by_price(df).collect()] == [("02", 300.0), ("01", 100.0), (None, 100.0)]
    assert [r.code_departement for r in curation.department_totals(df).collect()] == ["01", "02"]


def test_code_padding_is_idempotent_and_never_shortens(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    codes = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789AB", max_size=6)), min_size=1, max_size=200)

    @settings(max_examples=5, deadline=None)
    @given(codes)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "c string")
        out = df.select("c", zero_pad_code("c").alias("p")).select("c", "p", zero_pad_code("p").alias("pp"))
        for c, p, pp in out.collect():
            assert p == pp
            if c is None:
                assert p is None
            else:
                assert len(p) == max(2, len(c)) and p.endswith(c)

    check()


def test_ragged_csv_rows_are_rejected(spark, tmp_path):
    from estatelake.sources.csv_files import land_csv

    # Made-up extract for the test: the second data row has one field too few.
    text = "code_geo,echelle_geo,annee_mois,nb_ventes_maison\n1,departement,2024-01,3\n2,departement,2024-01\n"
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST"):
        land_csv(spark, _csv(tmp_path, "ragged.csv", text), str(tmp_path / "landed"), "area_month_stats")


def test_fractional_counts_are_rejected(spark, tmp_path):
    # Made-up extract for the test: a count written with a real fraction.
    text = "code_geo,echelle_geo,annee_mois,nb_ventes_maison\n1,departement,2024-01,3.5\n"
    with pytest.raises(Exception, match="not a whole number"):
        csv_scan(spark, _csv(tmp_path, "fraction.csv", text)).collect()
    ok = "code_geo,echelle_geo,annee_mois,nb_ventes_maison\n1,departement,2024-01,3.0\n"
    assert csv_scan(spark, _csv(tmp_path, "whole.csv", ok)).first().nb_ventes_maison == 3


def test_csv_folder_with_two_column_orders_is_rejected(spark, tmp_path):
    # Made-up extracts for the test: the same columns in another order.
    folder = tmp_path / "extracts"
    folder.mkdir()
    (folder / "a.csv").write_text("code_geo,libelle_geo\n01,Ain\n")
    (folder / "b.csv").write_text("libelle_geo,code_geo\nAisne,02\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        csv_scan(spark, str(folder)).collect()


def test_mean_as_delivered_follows_prices_that_are_not_finite(spark):
    """Made-up deliveries: area 1 first has no number as price, then an infinite one, then a plain one."""
    rows = [("1", 1, float("nan")), ("2", 1, 100.0), ("1", 2, float("inf")), ("1", 3, 300.0)]
    df = spark.createDataFrame(
        [("commune", code, "2024-01", 1, 1, price, datetime(2024, month, 1)) for code, month, price in rows],
        "echelle_geo string, code_geo string, annee_mois string, nb_ventes_maison int, nb_ventes_appartement int, moy_prix_m2_apt_maison double, date_extraction timestamp")
    means = [r.moy_prix_m2_apt_maison for r in revisions.trends_as_delivered(df).orderBy("date_extraction").collect()]
    assert math.isnan(means[0]) and means[1:] == [float("inf"), 200.0]
