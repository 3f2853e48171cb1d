"""Reference SQL (DuckDB dialect) for the audits of the landed monthly table."""

_SALES = "coalesce(nb_ventes_maison, 0) + coalesce(nb_ventes_appartement, 0)"

# Per column of the landed monthly table: total rows and NULL rows.
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_rows FROM area_month_stats"
    for c in (
        "code_geo", "libelle_geo", "code_parent", "echelle_geo", "annee_mois",
        "nb_ventes_maison", "nb_ventes_appartement", "nb_ventes_local",
        "moy_prix_m2_maison", "moy_prix_m2_appartement", "moy_prix_m2_apt_maison",
        "moy_prix_m2_local", "date_extraction",
    )
)

# Rows identical in all columns that occur more than once.
DUPLICATE_ROWS_SQL = """
SELECT echelle_geo, code_geo, annee_mois, date_extraction, CAST(count(*) AS BIGINT) AS copies
FROM area_month_stats
GROUP BY code_geo, libelle_geo, code_parent, echelle_geo, annee_mois, nb_ventes_maison, nb_ventes_appartement,
         nb_ventes_local, moy_prix_m2_maison, moy_prix_m2_appartement, moy_prix_m2_apt_maison, moy_prix_m2_local,
         date_extraction
HAVING count(*) > 1
"""

# First against latest delivered sales of area-months delivered more than once.
REVISION_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM area_month_stats WHERE annee_mois IS NOT NULL),
p AS (
  SELECT echelle_geo, code_geo, annee_mois, date_extraction, sum({_SALES}) AS s
  FROM d GROUP BY ALL
)
SELECT echelle_geo, code_geo, annee_mois,
       min(date_extraction) AS first_extraction, max(date_extraction) AS last_extraction,
       CAST(count(*) AS BIGINT) AS n_deliveries,
       CAST(arg_min(s, date_extraction) AS BIGINT) AS first_sales,
       CAST(arg_max(s, date_extraction) AS BIGINT) AS last_sales,
       CAST(arg_max(s, date_extraction) - arg_min(s, date_extraction) AS BIGINT) AS change
FROM p GROUP BY echelle_geo, code_geo, annee_mois
HAVING count(*) >= 2
"""

# Per delivery: rows, distinct area-months and months covered.
DELIVERY_SUMMARY_SQL = """
WITH k AS (
  SELECT date_extraction, CAST(count(*) AS BIGINT) AS n_keys
  FROM (SELECT DISTINCT date_extraction, echelle_geo, code_geo, annee_mois FROM area_month_stats)
  GROUP BY date_extraction
)
SELECT a.date_extraction, CAST(count(*) AS BIGINT) AS n_rows, any_value(k.n_keys) AS n_keys,
       CAST(count(DISTINCT a.annee_mois) AS BIGINT) AS n_months,
       min(a.annee_mois) AS min_month, max(a.annee_mois) AS max_month
FROM area_month_stats a JOIN k ON k.date_extraction = a.date_extraction
GROUP BY a.date_extraction
"""

# Per area: rows, distinct months, first and last month.
AREA_COVERAGE_SQL = """
SELECT echelle_geo, code_geo, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT annee_mois) AS BIGINT) AS n_months,
       min(annee_mois) AS first_month, max(annee_mois) AS last_month
FROM area_month_stats GROUP BY echelle_geo, code_geo
"""

# Areas whose trimmed label changed, with their first and last label.
LABEL_CHANGES_SQL = r"""
WITH r AS (
  SELECT echelle_geo, code_geo, annee_mois, regexp_replace(libelle_geo, '^\s+|\s+$', '', 'g') AS label
  FROM area_month_stats WHERE libelle_geo IS NOT NULL AND annee_mois IS NOT NULL
),
o AS (
  SELECT *,
         row_number() OVER (PARTITION BY echelle_geo, code_geo ORDER BY annee_mois, label) AS rf,
         row_number() OVER (PARTITION BY echelle_geo, code_geo ORDER BY annee_mois DESC, label DESC) AS rl
  FROM r
)
SELECT echelle_geo, code_geo, CAST(count(DISTINCT label) AS BIGINT) AS n_labels,
       max(CASE WHEN rf = 1 THEN label END) AS first_label,
       max(CASE WHEN rl = 1 THEN label END) AS last_label
FROM o GROUP BY echelle_geo, code_geo
HAVING count(DISTINCT label) >= 2
"""

# Per level and month: distinct areas, summed sales and mean price.
LEVEL_TRENDS_SQL = """
SELECT echelle_geo, annee_mois, CAST(count(DISTINCT code_geo) AS BIGINT) AS n_areas,
       CAST(coalesce(sum(nb_ventes_maison), 0) AS BIGINT) AS nb_ventes_maison,
       CAST(coalesce(sum(nb_ventes_appartement), 0) AS BIGINT) AS nb_ventes_appartement,
       avg(moy_prix_m2_apt_maison) AS moy_prix_m2_apt_maison
FROM area_month_stats WHERE annee_mois IS NOT NULL
GROUP BY echelle_geo, annee_mois
"""

# Area-months first delivered after the delivery that should have carried them.
LATE_ROWS_SQL = """
WITH k AS (
  SELECT echelle_geo, code_geo, annee_mois, min(date_extraction) AS first_extraction
  FROM area_month_stats WHERE annee_mois IS NOT NULL GROUP BY ALL
),
i AS (SELECT DISTINCT date_extraction AS t FROM area_month_stats),
e AS (
  SELECT k.*, (SELECT min(t) FROM i
               WHERE t >= try_strptime(k.annee_mois || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH) AS expected_extraction
  FROM k
)
SELECT echelle_geo, code_geo, annee_mois, expected_extraction, first_extraction,
       CAST((SELECT count(*) FROM i WHERE t > e.expected_extraction AND t <= e.first_extraction) AS INTEGER)
         AS deliveries_late
FROM e WHERE first_extraction > expected_extraction
"""

# Areas whose latest reported month is at least twelve months behind their level's latest month.
STALE_AREAS_SQL = """
WITH r AS (
  SELECT echelle_geo, code_geo, annee_mois,
         CAST(substr(annee_mois, 1, 4) AS INTEGER) * 12 + CAST(substr(annee_mois, 6, 2) AS INTEGER) - 1 AS m
  FROM area_month_stats WHERE regexp_full_match(annee_mois, '[0-9]{4}-(0[1-9]|1[0-2])')
),
a AS (SELECT echelle_geo, code_geo, max(annee_mois) AS last_month, max(m) AS am FROM r GROUP BY ALL),
l AS (SELECT echelle_geo, max(annee_mois) AS level_last_month, max(m) AS lm FROM r GROUP BY ALL)
SELECT a.echelle_geo, a.code_geo, a.last_month, l.level_last_month, CAST(l.lm - a.am AS INTEGER) AS months_behind
FROM a JOIN l ON a.echelle_geo = l.echelle_geo
WHERE l.lm - a.am >= 12
"""

# Per delivery: area-months first carried, how many of them late, and the largest lateness.
DELIVERY_LAG_PROFILE_SQL = f"""
WITH late AS ({LATE_ROWS_SQL}),
firsts AS (
  SELECT date_extraction, CAST(count(*) AS BIGINT) AS n_first_keys
  FROM (SELECT echelle_geo, code_geo, annee_mois, min(date_extraction) AS date_extraction
        FROM area_month_stats WHERE annee_mois IS NOT NULL GROUP BY ALL)
  GROUP BY date_extraction
),
l AS (
  SELECT first_extraction AS date_extraction, count(*) AS n_late_keys, max(deliveries_late) AS max_deliveries_late
  FROM late GROUP BY first_extraction
)
SELECT f.date_extraction, f.n_first_keys, CAST(coalesce(l.n_late_keys, 0) AS BIGINT) AS n_late_keys,
       l.max_deliveries_late
FROM firsts f LEFT JOIN l ON l.date_extraction = f.date_extraction
"""

# Rows per spelling of the level, with its normal form (trimmed, lower case, 'é'/'è' as 'e').
LEVEL_SPELLINGS_SQL = r"""
WITH s AS (
  SELECT echelle_geo, CAST(count(*) AS BIGINT) AS n_rows FROM area_month_stats GROUP BY echelle_geo
)
SELECT echelle_geo,
       replace(replace(lower(regexp_replace(echelle_geo, '^\s+|\s+$', '', 'g')), 'é', 'e'), 'è', 'e')
         AS normalized_level,
       n_rows,
       echelle_geo = replace(replace(lower(regexp_replace(echelle_geo, '^\s+|\s+$', '', 'g')), 'é', 'e'), 'è', 'e')
         AS exact
FROM s
"""
