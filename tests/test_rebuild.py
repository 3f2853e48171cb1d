"""The current table built from a folder of CSV files. The deliveries are made up for the test."""

from __future__ import annotations

from datetime import datetime

from estatelake.lake import Lake
from estatelake.plans import jobs
from estatelake.sources.csv_files import read_csv_folder, write_csv_folder

FILES = "file_id bigint, file_name string, kind string, delivered_at timestamp, declared_lines bigint"
LINES = "file_id bigint, line_no bigint, line string"
NAMES = ["Code Geo", "Libellé-Geo", "Échelle Geo", "Année-Mois", "NB_VENTES_MAISON", "moy_prix_m2_maison"]


def rebuilt(spark, folder, deliveries) -> tuple[set, set]:
    """``deliveries`` are (file id, day, column order, rows); returns the table and the rejected lines."""
    files = [(i, f"stats_{i}.csv", "monthly", datetime(2025, 4, day), None) for i, day, _, _ in deliveries]
    lines = [(i, k + 1, ",".join(row[c] for c in order)) for i, _, order, rows in deliveries for k, row in enumerate([NAMES, *rows])]
    spark.createDataFrame(files, FILES).write.parquet(f"{folder}/extract_files.parquet")
    spark.createDataFrame(lines, LINES).repartition(5).write.parquet(f"{folder}/extract_lines.parquet")
    lake = Lake.fresh(spark, "test-rebuild")
    table = jobs.rebuild_current_from_csv(spark, str(folder), lake).select(
        "echelle_geo", "code_geo", "annee_mois", "libelle_geo", "nb_ventes_maison", "moy_prix_m2_maison", "extra_col", "file_id", "line_no")
    rejected = spark.read.parquet(lake.zone("rebuild", "quarantine"))
    return {tuple(r) for r in table.collect()}, {(r.file_id, r.line_no, r.reason) for r in rejected.collect()}


def test_columns_are_matched_by_name_and_the_latest_delivery_wins(spark, tmp_path):
    old = [["1", "Ain", " Département", "2024-01", "5", "1000"], ["9", "x", "commune", "2024-01", "1", ""], ["", "x", "commune", "2024-01", "1", "1"]]
    new = [["01", " Ain ", "DEPARTEMENT ", "2024-01", "7.0", "NA"], ["9", "x", "canton", "2024-01", "1", "1"], ["9", "x", "epci", "2024-13", "1", "1"],
           ["9", "x", "epci", "2024-12", "many", "1"], ["9", '"a, b"', "epci", "2024-12", "2", "1"], ["9", "c", "epci", "2024-12", "3", "1"]]
    plain, turned = [0, 1, 2, 3, 4, 5], [3, 5, 0, 2, 1, 4]
    want = {("departement", "01", "2024-01", " Ain ", 7, None, None, 2, 2), ("commune", "9", "2024-01", "x", 1, None, None, 1, 3), ("epci", "9", "2024-12", "c", 3, 1.0, None, 2, 7)}
    reasons = {(1, 4, "no_code"), (2, 3, "unknown_level"), (2, 4, "no_month"), (2, 5, "bad_number")}
    for k, orders in enumerate([(plain, plain), (turned, plain), (plain, turned)]):
        deliveries = [(1, 1, orders[0], old), (2, 2, orders[1], new)]
        assert rebuilt(spark, tmp_path / f"{k}", deliveries[::-1 if k else 1]) == (want, reasons)


def test_lines_keep_their_numbers_when_files_are_read_in_blocks(spark, tmp_path):
    rows = [(i, k + 1, f"{'é' * (k % 40)},{k}" if k % 9 else "") for i in range(3) for k in range(3000 + i)]
    write_csv_folder(spark.createDataFrame(rows, LINES).repartition(7), f"{tmp_path}/csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = [tuple(r) for r in read_csv_folder(spark, f"{tmp_path}/csv", f"{tmp_path}/lines").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == rows


def test_lines_are_numbered_without_moving_them(spark, tmp_path):
    write_csv_folder(spark.createDataFrame([(i, k, f"{k}") for i in range(3) for k in (1, 2)], LINES), f"{tmp_path}/csv")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        numbered = read_csv_folder(spark, f"{tmp_path}/csv", f"{tmp_path}/lines")
        plan = numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
