SELECT 'cities' AS table_name, (SELECT count(*) FROM city_table) AS row_count
UNION ALL SELECT 'airport_country', (SELECT count(*) FROM airport_table)
UNION ALL SELECT 'as_statistics', (SELECT count(*) FROM asn_table)
UNION ALL SELECT 'countries', (SELECT count(*) FROM countries)
UNION ALL SELECT 'ndt_server_map', (SELECT count(*) FROM ndt_map)
UNION ALL SELECT 'cf_server_map', (SELECT count(*) FROM cf_map)
UNION ALL SELECT 'unified_telemetry', (SELECT count(*) FROM telemetry_store)
UNION ALL SELECT 'processed_dates', (SELECT count(*) FROM ingest_ledger)
