"""Reference SQL (DuckDB dialect) for the hierarchy checks."""

_SALES = "coalesce(nb_ventes_maison, 0) + coalesce(nb_ventes_appartement, 0)"

# Per parent code and month: rows, distinct children and summed sales.
PARENT_AREA_TOTALS_SQL = """
SELECT code_parent, annee_mois, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (echelle_geo, code_geo)) AS BIGINT) AS n_children,
       CAST(coalesce(sum(nb_ventes_maison), 0) AS BIGINT) AS nb_ventes_maison,
       CAST(coalesce(sum(nb_ventes_appartement), 0) AS BIGINT) AS nb_ventes_appartement
FROM area_month_stats WHERE code_parent IS NOT NULL AND annee_mois IS NOT NULL
GROUP BY code_parent, annee_mois
"""

# Department monthly sales against the sum over its communes.
ROLLUP_GAP_SQL = f"""
WITH d AS (
  SELECT lpad(code_geo, CAST(greatest(2, length(code_geo)) AS INTEGER), '0') AS code_departement, annee_mois,
         CAST(sum({_SALES}) AS BIGINT) AS dept_sales
  FROM area_month_stats WHERE echelle_geo = 'departement' AND annee_mois IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT code_parent AS code_departement, annee_mois, CAST(sum({_SALES}) AS BIGINT) AS commune_sales
  FROM area_month_stats
  WHERE echelle_geo = 'commune' AND annee_mois IS NOT NULL AND code_parent IS NOT NULL GROUP BY ALL
)
SELECT coalesce(d.code_departement, c.code_departement) AS code_departement,
       coalesce(d.annee_mois, c.annee_mois) AS annee_mois,
       d.dept_sales, c.commune_sales, d.dept_sales - c.commune_sales AS gap
FROM d FULL OUTER JOIN c ON d.code_departement = c.code_departement AND d.annee_mois = c.annee_mois
"""

# EPCI monthly sales against the sum over the communes that belonged to it that year.
EPCI_ROLLUP_GAP_SQL = f"""
WITH e AS (
  SELECT code_geo AS code_epci, annee_mois, CAST(sum({_SALES}) AS BIGINT) AS epci_sales
  FROM area_month_stats WHERE echelle_geo = 'epci' AND annee_mois IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT code_epci, annee_mois, CAST(sum({_SALES}) AS BIGINT) AS commune_sales
  FROM area_month_stats JOIN epci_communes ON code_commune = code_geo AND annee = left(annee_mois, 4)
  WHERE echelle_geo = 'commune' AND code_epci IS NOT NULL GROUP BY ALL
)
SELECT coalesce(e.code_epci, c.code_epci) AS code_epci, coalesce(e.annee_mois, c.annee_mois) AS annee_mois,
       e.epci_sales, c.commune_sales, e.epci_sales - c.commune_sales AS gap
FROM e FULL OUTER JOIN c ON e.code_epci = c.code_epci AND e.annee_mois = c.annee_mois
"""

# Whole-period sales against the sum of monthly sales per area.
PERIOD_MONTHLY_GAP_SQL = f"""
WITH p AS (
  SELECT echelle_geo, code_geo,
         CAST(sum(coalesce(nb_ventes_whole_maison, 0) + coalesce(nb_ventes_whole_appartement, 0)) AS BIGINT)
           AS period_sales
  FROM area_period_stats GROUP BY ALL
),
m AS (SELECT echelle_geo, code_geo, CAST(sum({_SALES}) AS BIGINT) AS monthly_sales FROM area_month_stats GROUP BY ALL)
SELECT coalesce(p.echelle_geo, m.echelle_geo) AS echelle_geo, coalesce(p.code_geo, m.code_geo) AS code_geo,
       p.period_sales, m.monthly_sales, p.period_sales - m.monthly_sales AS gap
FROM p FULL OUTER JOIN m ON p.echelle_geo = m.echelle_geo AND p.code_geo = m.code_geo
"""

# Each area's department, chain top and chain length, by following parents.
AREA_ANCESTRY_SQL = """
WITH RECURSIVE areas AS (
  SELECT echelle_geo, code_geo, min(code_parent) AS parent_code,
         CASE echelle_geo WHEN 'section' THEN 'commune' WHEN 'commune' THEN 'departement'
                          WHEN 'epci' THEN 'departement' WHEN 'departement' THEN 'region'
                          WHEN 'region' THEN 'nation' END AS parent_level
  FROM area_month_stats
  WHERE echelle_geo IN ('nation', 'region', 'departement', 'epci', 'commune', 'section')
  GROUP BY echelle_geo, code_geo
),
chain(echelle_geo, code_geo, cur_level, cur_code, depth, dep) AS (
  SELECT echelle_geo, code_geo, echelle_geo, code_geo, 0,
         CASE WHEN echelle_geo = 'departement' THEN code_geo END
  FROM areas
  UNION ALL
  SELECT c.echelle_geo, c.code_geo, p.echelle_geo, p.code_geo, c.depth + 1,
         coalesce(c.dep, CASE WHEN p.echelle_geo = 'departement' THEN p.code_geo END)
  FROM chain c
  JOIN areas cur ON cur.echelle_geo = c.cur_level AND cur.code_geo = c.cur_code
  JOIN areas p ON p.echelle_geo = cur.parent_level AND p.code_geo = cur.parent_code
)
SELECT echelle_geo, code_geo, arg_max(dep, depth) AS departement_code, arg_max(cur_code, depth) AS root_code,
       CAST(max(depth) AS INTEGER) AS depth
FROM chain GROUP BY echelle_geo, code_geo
"""

# Each region's monthly sales against the sum over its departments.
REGION_ROLLUP_GAP_SQL = f"""
WITH r AS (
  SELECT code_geo AS code_region, annee_mois, CAST(sum({_SALES}) AS BIGINT) AS region_sales
  FROM area_month_stats WHERE echelle_geo = 'region' AND annee_mois IS NOT NULL GROUP BY ALL
),
d AS (
  SELECT code_parent AS code_region, annee_mois, CAST(sum({_SALES}) AS BIGINT) AS departement_sales
  FROM area_month_stats
  WHERE echelle_geo = 'departement' AND annee_mois IS NOT NULL AND code_parent IS NOT NULL GROUP BY ALL
)
SELECT coalesce(r.code_region, d.code_region) AS code_region, coalesce(r.annee_mois, d.annee_mois) AS annee_mois,
       r.region_sales, d.departement_sales, r.region_sales - d.departement_sales AS gap
FROM r FULL OUTER JOIN d ON r.code_region = d.code_region AND r.annee_mois = d.annee_mois
"""
