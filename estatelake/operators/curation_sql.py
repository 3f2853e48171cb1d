"""Reference SQL (DuckDB dialect) for the curated tables."""

from estatelake.operators.staging_sql import STAGED_COMMUNE_MONTHLY_SQL, STAGED_MONTHLY_SQL

_TRENDS_TEMPLATE = """
WITH staged AS ({staged})
SELECT date_mutation,
       CAST(sum(nb_ventes_maison + nb_ventes_appartement) AS BIGINT) AS nb_mutations,
       CAST(sum(nb_ventes_appartement) AS BIGINT) AS nb_ventes_appartement,
       CAST(sum(nb_ventes_maison) AS BIGINT) AS nb_ventes_maison,
       avg(valeur_fonciere_moyenne) AS valeur_fonciere_moyenne
FROM staged
WHERE date_mutation IS NOT NULL
GROUP BY date_mutation
ORDER BY date_mutation
"""

# National monthly trends from the staged department rows.
NATIONAL_TRENDS_SQL = _TRENDS_TEMPLATE.format(staged=STAGED_MONTHLY_SQL)

# Monthly trends from the staged commune rows.
COMMUNE_TRENDS_SQL = _TRENDS_TEMPLATE.format(staged=STAGED_COMMUNE_MONTHLY_SQL)

# Per-department totals with the label of the earliest month.
DEPARTMENT_TOTALS_SQL = f"""
WITH staged AS ({STAGED_MONTHLY_SQL}),
labels AS (
  SELECT code_departement, libelle_geo,
         row_number() OVER (PARTITION BY code_departement ORDER BY date_mutation, libelle_geo) AS rn
  FROM staged WHERE code_departement IS NOT NULL AND libelle_geo IS NOT NULL
),
totals AS (
  SELECT code_departement,
         CAST(sum(nb_ventes_maison + nb_ventes_appartement) AS BIGINT) AS nb_mutations,
         CAST(sum(nb_ventes_appartement) AS BIGINT) AS nb_ventes_appartement,
         CAST(sum(nb_ventes_maison) AS BIGINT) AS nb_ventes_maison
  FROM staged WHERE code_departement IS NOT NULL
  GROUP BY code_departement
)
SELECT t.code_departement, t.nb_mutations, t.nb_ventes_appartement, t.nb_ventes_maison, l.libelle_geo
FROM totals t LEFT JOIN labels l ON l.code_departement = t.code_departement AND l.rn = 1
ORDER BY t.nb_mutations DESC, t.code_departement
"""

# Per-department monthly trends from the staged department rows.
DEPARTMENT_TRENDS_SQL = f"""
WITH staged AS ({STAGED_MONTHLY_SQL})
SELECT code_departement, date_mutation,
       CAST(sum(nb_ventes_maison + nb_ventes_appartement) AS BIGINT) AS nb_mutations,
       CAST(sum(nb_ventes_appartement) AS BIGINT) AS nb_ventes_appartement,
       CAST(sum(nb_ventes_maison) AS BIGINT) AS nb_ventes_maison,
       avg(valeur_fonciere_moyenne) AS valeur_fonciere_moyenne
FROM staged
GROUP BY code_departement, date_mutation
ORDER BY code_departement NULLS LAST, date_mutation
"""

# National sales and mean price per calendar year of the staged department rows.
ANNUAL_TRENDS_SQL = f"""
WITH staged AS ({STAGED_MONTHLY_SQL})
SELECT substr(date_mutation, 1, 4) AS annee,
       CAST(sum(nb_ventes_maison + nb_ventes_appartement) AS BIGINT) AS nb_mutations,
       CAST(sum(nb_ventes_appartement) AS BIGINT) AS nb_ventes_appartement,
       CAST(sum(nb_ventes_maison) AS BIGINT) AS nb_ventes_maison,
       avg(valeur_fonciere_moyenne) AS valeur_fonciere_moyenne
FROM staged
WHERE regexp_full_match(date_mutation, '[0-9]{{4}}-(0[1-9]|1[0-2])')
GROUP BY 1 ORDER BY 1
"""
