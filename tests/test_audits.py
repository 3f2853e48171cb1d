"""Audits and hierarchy checks on small made-up tables with their corner cases."""

from __future__ import annotations

import datetime as dt

from estatelake.operators import audits, hierarchy

MONTHLY_SCHEMA = (
    "code_geo string, libelle_geo string, code_parent string, echelle_geo string, annee_mois string, "
    "nb_ventes_maison long, nb_ventes_appartement long, nb_ventes_local long, moy_prix_m2_maison double, "
    "moy_prix_m2_appartement double, moy_prix_m2_apt_maison double, moy_prix_m2_local double, "
    "date_extraction timestamp_ntz"
)

APR = dt.datetime(2024, 4, 1, 0, 0)      # a delivery exactly on the first day of a month
OCT = dt.datetime(2024, 10, 15, 6, 30)
APR25 = dt.datetime(2025, 4, 15, 6, 30)


def _row(code, level, month, when, parent=None, label="x", house=1, flat=1):
    return (code, label, parent, level, month, house, flat, None, None, None, 100.0, None, when)


def test_late_rows_corner_cases(spark):
    # Made-up deliveries for the test.
    df = spark.createDataFrame(
        [
            _row("01", "departement", "2024-03", APR),     # on time: expected is the 1 April delivery itself
            _row("02", "departement", "2024-03", OCT),     # one delivery late
            _row("03", "departement", "2024-03", APR25),   # two deliveries late
            _row("03", "departement", "2024-03", OCT),     # ... but first arrived in October: one late
            _row("04", "departement", "2025-03", APR25),   # on time
            _row("05", "departement", None, APR25),        # no month: ignored
            _row("06", "departement", "bad", APR25),       # not a month: never late
        ],
        MONTHLY_SCHEMA,
    )
    got = sorted((r.code_geo, r.expected_extraction, r.first_extraction, r.deliveries_late)
                 for r in audits.late_rows(df).collect())
    assert got == [("02", APR, OCT, 1), ("03", APR, OCT, 1)]


def test_rollup_gap_one_sided_keys(spark):
    # Made-up rows for the test: department 1 unpadded, a commune without parent, a lone commune side.
    df = spark.createDataFrame(
        [
            _row("1", "departement", "2024-01", OCT, house=5, flat=5),
            _row("01001", "commune", "2024-01", OCT, parent="01", house=3, flat=None),
            _row("01002", "commune", "2024-01", OCT, parent=None, house=4, flat=4),
            _row("02001", "commune", "2024-01", OCT, parent="02", house=2, flat=2),
            _row("1", "departement", None, OCT, house=9, flat=9),
        ],
        MONTHLY_SCHEMA,
    )
    got = sorted(tuple(r) for r in hierarchy.department_rollup_gap(df).collect())
    assert got == [("01", "2024-01", 10, 3, 7), ("02", "2024-01", None, 4, None)]


def test_area_ancestry_chains(spark):
    # Made-up hierarchy for the test: a full chain, an epci, a section whose commune is missing,
    # and a commune pointing to a department that does not exist.
    rows = [
        _row("FR", "nation", "2024-01", OCT),
        _row("84", "region", "2024-01", OCT, parent="FR"),
        _row("01", "departement", "2024-01", OCT, parent="84"),
        _row("200000001", "epci", "2024-01", OCT, parent="01"),
        _row("01001", "commune", "2024-01", OCT, parent="01"),
        _row("01001000AB", "section", "2024-01", OCT, parent="01001"),
        _row("01002000AB", "section", "2024-01", OCT, parent="01002"),
        _row("99001", "commune", "2024-01", OCT, parent="99"),
        _row("01001", "Commune", "2024-01", OCT, parent="01"),
    ]
    got = {(r.echelle_geo, r.code_geo): (r.departement_code, r.root_code, r.depth)
           for r in hierarchy.area_ancestry(spark.createDataFrame(rows, MONTHLY_SCHEMA), checkpoint=False).collect()}
    assert got == {
        ("nation", "FR"): (None, "FR", 0),
        ("region", "84"): (None, "FR", 1),
        ("departement", "01"): ("01", "FR", 2),
        ("epci", "200000001"): ("01", "FR", 3),
        ("commune", "01001"): ("01", "FR", 3),
        ("section", "01001000AB"): ("01", "FR", 4),
        ("section", "01002000AB"): (None, "01002000AB", 0),
        ("commune", "99001"): (None, "99001", 0),
    }


def test_revision_changes_count_repeats_once(spark):
    # Made-up deliveries for the test: an exact repeat in the first delivery, a revision later.
    df = spark.createDataFrame(
        [
            _row("01", "departement", "2024-03", APR, house=2, flat=3),
            _row("01", "departement", "2024-03", APR, house=2, flat=3),
            _row("01", "departement", "2024-03", OCT, house=4, flat=None),
            _row("02", "departement", "2024-03", OCT, house=1, flat=1),
        ],
        MONTHLY_SCHEMA,
    )
    got = [tuple(r) for r in audits.revision_changes(df).collect()]
    assert got == [("departement", "01", "2024-03", APR, OCT, 2, 5, 4, -1)]


def test_late_rows_do_not_depend_on_the_session_time_zone(spark):
    # Made-up deliveries for the test; the boundary case is a delivery at midnight on the 1st.
    df = spark.createDataFrame(
        [_row("01", "departement", "2024-03", APR), _row("02", "departement", "2024-03", OCT)], MONTHLY_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got = sorted((r.code_geo, r.deliveries_late) for r in audits.late_rows(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("02", 1)]
