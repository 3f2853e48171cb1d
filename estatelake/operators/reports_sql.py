"""Reference SQL (DuckDB dialect) for the market reports over the staged rows."""

from estatelake.operators.staging_sql import STAGED_COMMUNE_MONTHLY_SQL, STAGED_MONTHLY_SQL

_S = f"WITH staged AS ({STAGED_MONTHLY_SQL})"

# Earliest and latest staged month.
PERIOD_COVERED_SQL = f"""{_S}
SELECT min(date_mutation) AS date_debut, max(date_mutation) AS date_fin FROM staged
"""

# Mean apartment and house price over rows where both are above 0.
MEAN_PRICE_BY_TYPE_SQL = f"""{_S}
SELECT round(avg(prix_m2_moyen_appartement), 0) AS prix_m2_appart,
       round(avg(prix_m2_moyen_maison), 0) AS prix_m2_maison
FROM staged WHERE prix_m2_moyen_appartement > 0 AND prix_m2_moyen_maison > 0
"""

# Per-department mean apartment and house price over rows where both are above 0.
DEPARTMENT_PRICE_BY_TYPE_SQL = f"""{_S}
SELECT code_departement,
       round(avg(prix_m2_moyen_appartement), 0) AS prix_m2_appart,
       round(avg(prix_m2_moyen_maison), 0) AS prix_m2_maison,
       CAST(count(*) AS BIGINT) AS n_rows
FROM staged WHERE prix_m2_moyen_appartement > 0 AND prix_m2_moyen_maison > 0
GROUP BY code_departement
"""

_YOY_TEMPLATE = """WITH staged AS ({staged}),
m AS (SELECT {keys} date_mutation, avg(valeur_fonciere_moyenne) AS m FROM staged GROUP BY ALL),
l AS (SELECT *, lag(m, 12) OVER ({partition} ORDER BY date_mutation) AS p FROM m)
SELECT {keys} date_mutation, round(m, 0) AS prix_actuel, round(p, 0) AS prix_annee_precedente,
       round((m - p) / nullif(p, 0) * 100, 2) + 0.0 AS evolution_pct
FROM l
"""

# National year-over-year report: the twelve newest months.
PRICE_YEAR_OVER_YEAR_SQL = _YOY_TEMPLATE.format(staged=STAGED_MONTHLY_SQL, keys="", partition="") + \
    "ORDER BY date_mutation DESC LIMIT 12\n"

# Year-over-year change for every department and month.
DEPARTMENT_YEAR_OVER_YEAR_SQL = _YOY_TEMPLATE.format(
    staged=STAGED_MONTHLY_SQL, keys="code_departement,", partition="PARTITION BY code_departement")

# Year-over-year change for every commune and month.
COMMUNE_YEAR_OVER_YEAR_SQL = _YOY_TEMPLATE.format(
    staged=STAGED_COMMUNE_MONTHLY_SQL, keys="code_departement,", partition="PARTITION BY code_departement")

# Ten departments with the most sales.
TOP_DEPARTMENTS_BY_VOLUME_SQL = f"""{_S}
SELECT code_departement, CAST(sum(nb_ventes_maison + nb_ventes_appartement) AS BIGINT) AS total_transactions
FROM staged GROUP BY code_departement
ORDER BY total_transactions DESC, code_departement NULLS LAST LIMIT 10
"""

# Ten departments with the highest rounded mean price.
TOP_DEPARTMENTS_BY_PRICE_SQL = f"""{_S}
SELECT code_departement, round(avg(valeur_fonciere_moyenne), 0) AS prix_moyen_m2
FROM staged GROUP BY code_departement
ORDER BY prix_moyen_m2 DESC, code_departement NULLS LAST LIMIT 10
"""

# Ten communes with the most house and apartment sales.
TOP_COMMUNES_BY_VOLUME_SQL = """
SELECT code_geo,
       CAST(sum(coalesce(nb_ventes_maison, 0) + coalesce(nb_ventes_appartement, 0)) AS BIGINT) AS total_transactions
FROM area_month_stats WHERE echelle_geo = 'commune'
GROUP BY code_geo ORDER BY total_transactions DESC, code_geo LIMIT 10
"""

# Calendar months absent from each department's staged series.
MISSING_MONTHS_SQL = f"""{_S},
valid AS (
  SELECT DISTINCT code_departement, date_mutation FROM staged
  WHERE regexp_full_match(date_mutation, '[0-9]{{4}}-(0[1-9]|1[0-2])')
),
bounds AS (
  SELECT min(date_mutation) AS lo, max(date_mutation) AS hi FROM staged
  WHERE regexp_full_match(date_mutation, '[0-9]{{4}}-(0[1-9]|1[0-2])')
),
months AS (
  SELECT strftime(d, '%Y-%m') AS date_mutation
  FROM bounds, unnest(generate_series(strptime(lo || '-01', '%Y-%m-%d'), strptime(hi || '-01', '%Y-%m-%d'),
                                      INTERVAL 1 MONTH)) AS t(d)
),
depts AS (SELECT DISTINCT code_departement FROM staged WHERE code_departement IS NOT NULL)
SELECT d.code_departement, m.date_mutation
FROM depts d CROSS JOIN months m
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.code_departement = d.code_departement
                                          AND v.date_mutation = m.date_mutation)
"""

# Per commune, mean apartment and house price over rows where both are above 0.
COMMUNE_PRICE_BY_TYPE_SQL = f"""
WITH staged AS ({STAGED_COMMUNE_MONTHLY_SQL})
SELECT code_departement,
       round(avg(prix_m2_moyen_appartement), 0) AS prix_m2_appart,
       round(avg(prix_m2_moyen_maison), 0) AS prix_m2_maison,
       CAST(count(*) AS BIGINT) AS n_rows
FROM staged WHERE prix_m2_moyen_appartement > 0 AND prix_m2_moyen_maison > 0
GROUP BY code_departement
"""
