SELECT k.list_kind, s.asns
FROM (SELECT 'ingest' AS list_kind UNION ALL SELECT 'terrestrial') k
LEFT JOIN (SELECT list_kind, string_agg(CAST(asn AS VARCHAR), ',' ORDER BY asn) AS asns
           FROM top_asns GROUP BY list_kind) s USING (list_kind)
