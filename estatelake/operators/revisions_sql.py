"""Reference SQL (DuckDB dialect) for current figures after revisions."""

# For each (level, code, month), the distinct rows of its latest delivery.
CURRENT_ROWS_SQL = """
SELECT DISTINCT code_geo, libelle_geo, code_parent, echelle_geo, annee_mois, nb_ventes_maison,
       nb_ventes_appartement, nb_ventes_local, moy_prix_m2_maison, moy_prix_m2_appartement,
       moy_prix_m2_apt_maison, moy_prix_m2_local, date_extraction
FROM (
  SELECT *, max(date_extraction) OVER (PARTITION BY echelle_geo, code_geo, annee_mois) AS latest
  FROM area_month_stats
)
WHERE date_extraction = latest
"""

# National monthly trends over the current figures only.
CURRENT_TRENDS_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
staged AS (
  SELECT coalesce(annee_mois, '0') AS date_mutation,
         coalesce(nb_ventes_maison, 0) AS nb_ventes_maison,
         coalesce(nb_ventes_appartement, 0) AS nb_ventes_appartement,
         coalesce(moy_prix_m2_apt_maison, 0) AS valeur_fonciere_moyenne
  FROM cur WHERE echelle_geo = 'departement'
)
SELECT date_mutation,
       CAST(sum(nb_ventes_maison + nb_ventes_appartement) AS BIGINT) AS nb_mutations,
       CAST(sum(nb_ventes_appartement) AS BIGINT) AS nb_ventes_appartement,
       CAST(sum(nb_ventes_maison) AS BIGINT) AS nb_ventes_maison,
       avg(valeur_fonciere_moyenne) AS valeur_fonciere_moyenne
FROM staged GROUP BY date_mutation ORDER BY date_mutation
"""

# Monthly sales and mean price per level as they stood after each delivery.
TRENDS_AS_DELIVERED_SQL = """
WITH r AS (SELECT DISTINCT * FROM area_month_stats WHERE annee_mois IS NOT NULL),
i AS (SELECT DISTINCT date_extraction AS instant FROM r),
latest AS (
  SELECT instant, echelle_geo, code_geo, annee_mois, max(date_extraction) AS date_extraction
  FROM r JOIN i ON date_extraction <= instant GROUP BY instant, echelle_geo, code_geo, annee_mois
)
SELECT r.echelle_geo, r.annee_mois, instant AS date_extraction, count(DISTINCT r.code_geo) AS n_areas,
       CAST(coalesce(sum(nb_ventes_maison), 0) AS BIGINT) AS nb_ventes_maison,
       CAST(coalesce(sum(nb_ventes_appartement), 0) AS BIGINT) AS nb_ventes_appartement,
       avg(moy_prix_m2_apt_maison) AS moy_prix_m2_apt_maison
FROM r JOIN latest l ON r.date_extraction = l.date_extraction AND r.echelle_geo IS NOT DISTINCT FROM l.echelle_geo
  AND r.code_geo IS NOT DISTINCT FROM l.code_geo AND r.annee_mois = l.annee_mois
GROUP BY r.echelle_geo, r.annee_mois, instant
"""
