SELECT asn, asn_name, rank, country_code, country_name FROM asn_flat
