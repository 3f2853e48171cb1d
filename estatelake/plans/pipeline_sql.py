"""Reference SQL (DuckDB dialect) for the pipeline's outputs: warehouse audit, reports, refresh."""

from estatelake.operators.curation_sql import DEPARTMENT_TOTALS_SQL, NATIONAL_TRENDS_SQL
from estatelake.operators.reports_sql import (
    MEAN_PRICE_BY_TYPE_SQL,
    PERIOD_COVERED_SQL,
    PRICE_YEAR_OVER_YEAR_SQL,
    TOP_DEPARTMENTS_BY_PRICE_SQL,
    TOP_DEPARTMENTS_BY_VOLUME_SQL,
)
from estatelake.operators.staging_sql import STAGED_AGGREGATED_SQL, STAGED_MONTHLY_SQL

# Rows and columns of the three warehouse tables after a load.
WAREHOUSE_AUDIT_SQL = f"""
SELECT 'detail_monthly' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count
FROM ({STAGED_MONTHLY_SQL})
UNION ALL
SELECT 'bi_trends', CAST(count(*) AS BIGINT), CAST(5 AS INTEGER) FROM ({NATIONAL_TRENDS_SQL})
UNION ALL
SELECT 'bi_departments', CAST(count(*) AS BIGINT), CAST(5 AS INTEGER) FROM ({DEPARTMENT_TOTALS_SQL})
"""

# Row counts of the warehouse tables registered again from their locations.
REATTACHED_COUNTS_SQL = f"""
SELECT table_name, row_count FROM ({WAREHOUSE_AUDIT_SQL})
"""

# The five market reports as one long table.
MARKET_REPORT_SQL = f"""
WITH period AS ({PERIOD_COVERED_SQL}),
price AS ({MEAN_PRICE_BY_TYPE_SQL}),
yoy AS (SELECT *, row_number() OVER (ORDER BY date_mutation DESC) AS pos FROM ({PRICE_YEAR_OVER_YEAR_SQL})),
vol AS (SELECT *, row_number() OVER (ORDER BY total_transactions DESC, code_departement NULLS LAST) AS pos
        FROM ({TOP_DEPARTMENTS_BY_VOLUME_SQL})),
top AS (SELECT *, row_number() OVER (ORDER BY prix_moyen_m2 DESC, code_departement NULLS LAST) AS pos
        FROM ({TOP_DEPARTMENTS_BY_PRICE_SQL}))
SELECT 'period' AS report, CAST(1 AS INTEGER) AS position, date_debut AS item, 'date_debut' AS metric,
       CAST(NULL AS DOUBLE) AS value FROM period
UNION ALL SELECT 'period', 1, date_fin, 'date_fin', NULL FROM period
UNION ALL SELECT 'price_by_type', 1, NULL, 'prix_m2_appart', prix_m2_appart FROM price
UNION ALL SELECT 'price_by_type', 1, NULL, 'prix_m2_maison', prix_m2_maison FROM price
UNION ALL SELECT 'year_over_year', pos, date_mutation, 'prix_actuel', prix_actuel FROM yoy
UNION ALL SELECT 'year_over_year', pos, date_mutation, 'prix_annee_precedente', prix_annee_precedente FROM yoy
UNION ALL SELECT 'year_over_year', pos, date_mutation, 'evolution_pct', evolution_pct FROM yoy
UNION ALL SELECT 'top_volume', pos, code_departement, 'total_transactions', total_transactions FROM vol
UNION ALL SELECT 'top_price', pos, code_departement, 'prix_moyen_m2', prix_moyen_m2 FROM top
"""

# Status and row count of every output of a full refresh.
REFRESH_OUTPUTS_SQL = f"""
SELECT 'stg_monthly' AS output, 'done' AS status, CAST(count(*) AS BIGINT) AS row_count FROM ({STAGED_MONTHLY_SQL})
UNION ALL SELECT 'stg_aggregated', 'done', CAST(count(*) AS BIGINT) FROM ({STAGED_AGGREGATED_SQL})
UNION ALL SELECT 'bi_trends', 'done', CAST(count(*) AS BIGINT) FROM ({NATIONAL_TRENDS_SQL})
UNION ALL SELECT 'bi_departments', 'done', CAST(count(*) AS BIGINT) FROM ({DEPARTMENT_TOTALS_SQL})
UNION ALL SELECT 'detail_monthly', 'done', CAST(count(*) AS BIGINT) FROM ({STAGED_MONTHLY_SQL})
UNION ALL SELECT 'market_report', 'done', CAST(count(*) AS BIGINT) FROM ({MARKET_REPORT_SQL})
"""

# Row count and ordered columns of each landed table.
TABLE_AUDIT_SQL = """
SELECT 'area_month_stats' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       ['code_geo', 'libelle_geo', 'code_parent', 'echelle_geo', 'annee_mois', 'nb_ventes_maison',
        'nb_ventes_appartement', 'nb_ventes_local', 'moy_prix_m2_maison', 'moy_prix_m2_appartement',
        'moy_prix_m2_apt_maison', 'moy_prix_m2_local', 'date_extraction'] AS columns
FROM area_month_stats
UNION ALL
SELECT 'area_period_stats', CAST(count(*) AS BIGINT),
       ['code_geo', 'libelle_geo', 'code_parent', 'echelle_geo', 'nb_ventes_whole_appartement',
        'nb_ventes_whole_maison', 'nb_ventes_whole_apt_maison', 'nb_ventes_whole_local',
        'moy_prix_m2_whole_appartement', 'moy_prix_m2_whole_maison', 'moy_prix_m2_whole_apt_maison',
        'moy_prix_m2_whole_local']
FROM area_period_stats
UNION ALL
SELECT 'extract_files', CAST(count(*) AS BIGINT), ['file_id', 'file_name', 'kind', 'delivered_at', 'declared_lines']
FROM extract_files
UNION ALL
SELECT 'extract_lines', CAST(count(*) AS BIGINT), ['file_id', 'line_no', 'line'] FROM extract_lines
"""
