"""Reference SQL (DuckDB dialect) stating what staging returns, over the landed tables as views."""

_STAGED_MONTHLY_TEMPLATE = """
SELECT
  CASE WHEN code_geo IS NULL THEN NULL
       ELSE lpad(code_geo, CAST(greatest(2, length(code_geo)) AS INTEGER), '0') END AS code_departement,
  coalesce(libelle_geo, '0') AS libelle_geo,
  coalesce(code_parent, '0') AS code_parent,
  coalesce(echelle_geo, '0') AS echelle_geo,
  coalesce(annee_mois, '0') AS date_mutation,
  coalesce(nb_ventes_maison, 0) AS nb_ventes_maison,
  coalesce(nb_ventes_appartement, 0) AS nb_ventes_appartement,
  coalesce(nb_ventes_local, 0) AS nb_ventes_local,
  coalesce(moy_prix_m2_maison, 0) AS prix_m2_moyen_maison,
  coalesce(moy_prix_m2_appartement, 0) AS prix_m2_moyen_appartement,
  coalesce(moy_prix_m2_apt_maison, 0) AS valeur_fonciere_moyenne,
  coalesce(moy_prix_m2_local, 0) AS moy_prix_m2_local,
  date_extraction
FROM area_month_stats
WHERE echelle_geo = '{level}'
"""

# Staged department rows of the monthly statistics.
STAGED_MONTHLY_SQL = _STAGED_MONTHLY_TEMPLATE.format(level="departement")

# Staged commune rows of the monthly statistics.
STAGED_COMMUNE_MONTHLY_SQL = _STAGED_MONTHLY_TEMPLATE.format(level="commune")

# Staged department rows of the whole-period statistics.
STAGED_AGGREGATED_SQL = """
SELECT
  CASE WHEN code_geo IS NULL THEN NULL
       ELSE lpad(code_geo, CAST(greatest(2, length(code_geo)) AS INTEGER), '0') END AS code_departement,
  coalesce(libelle_geo, '0') AS libelle_geo,
  coalesce(code_parent, '0') AS code_parent,
  coalesce(echelle_geo, '0') AS echelle_geo,
  coalesce(nb_ventes_whole_appartement, 0) AS nb_ventes_appartement,
  coalesce(nb_ventes_whole_maison, 0) AS nb_ventes_maison,
  coalesce(nb_ventes_whole_apt_maison, 0) AS nb_ventes_whole_apt_maison,
  coalesce(nb_ventes_whole_local, 0) AS nb_ventes_whole_local,
  coalesce(moy_prix_m2_whole_appartement, 0) AS prix_m2_moyen_appartement,
  coalesce(moy_prix_m2_whole_maison, 0) AS prix_m2_moyen_maison,
  coalesce(moy_prix_m2_whole_apt_maison, 0) AS moy_prix_m2_whole_apt_maison,
  coalesce(moy_prix_m2_whole_local, 0) AS moy_prix_m2_whole_local
FROM area_period_stats
WHERE echelle_geo = 'departement'
"""
