SELECT asn, country_name, rank, rank_within_country FROM asn_rank
