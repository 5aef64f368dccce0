SELECT list_kind, asn FROM top_asns
