SELECT f.asn, f.data_source, f.year, f.month, count(*) AS tests,
  any_value(t.asn_name) AS asn_name, any_value(r.rank_within_country) AS rank_within_country
FROM facts_keyed f
LEFT JOIN asn_table t ON f.asn = t.asn
LEFT JOIN asn_rank r ON f.asn = r.asn
GROUP BY f.asn, f.data_source, f.year, f.month
