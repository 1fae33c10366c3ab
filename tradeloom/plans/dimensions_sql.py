"""DuckDB reference queries for the ``dimensions`` plans, excluding surrogate keys."""

SECURITY_ENTRIES = "SELECT DISTINCT * FROM security_listings"

REGION_ENTRIES = "SELECT DISTINCT * FROM region_listings"

DIMENSION_ENTRIES = f"""
SELECT 'securities' AS table_name, * RENAME (security_name AS entry_name) FROM ({SECURITY_ENTRIES})
UNION ALL BY NAME SELECT 'regions' AS table_name, * RENAME (region_name AS entry_name) FROM ({REGION_ENTRIES})
"""

BOOTSTRAP_WAREHOUSE = f"""
SELECT * FROM (VALUES
    ('securities', 4, (SELECT count(*) FROM ({SECURITY_ENTRIES}))),
    ('regions', 3, (SELECT count(*) FROM ({REGION_ENTRIES}))),
    ('transactions', 13, 0),
    ('transaction_summary', 5, 0),
    ('historical_prices', 6, 0),
    ('performance_metrics', 11, 0),
    ('transaction_metrics', 6, 0),
    ('anomalies', 11, 0)) AS warehouse(table_name, column_count, row_count)
"""

SECURITY_ACTIONS = """
WITH listed AS (
    SELECT * FROM security_listings WHERE security_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY security_name ORDER BY security_type, sector) = 1)
SELECT s.security_id AS stored_id, coalesce(s.security_name, l.security_name) AS security_name,
       if(l.security_name IS NULL, s.security_type, l.security_type) AS security_type,
       if(l.security_name IS NULL, s.sector, l.sector) AS sector,
       CASE WHEN s.security_id IS NULL THEN 'inserted'
            WHEN l.security_name IS NULL THEN 'unlisted'
            WHEN s.security_type IS DISTINCT FROM l.security_type THEN 'updated'
            WHEN s.sector IS DISTINCT FROM l.sector THEN 'updated'
            ELSE 'unchanged' END AS action
FROM securities s FULL JOIN listed l ON s.security_name = l.security_name
"""

ENRICH_SECURITIES = """
SELECT t.*, security_name, s.security_type AS listed_security_type, sector, s.security_id IS NOT NULL AS listed
FROM trades t LEFT JOIN securities s ON t.security_id = s.security_id
"""

ENRICH_REGIONS = """
SELECT trades.*, region_name, country FROM trades JOIN regions USING (region_id)
WHERE region_name IN ('Midlora', 'Eastern Reach', 'Île-Dorane')
"""
