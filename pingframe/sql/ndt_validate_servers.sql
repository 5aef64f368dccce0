SELECT * EXCLUDE (k_cohort, k_year, k_month, server_valid) FROM ndt_marked WHERE server_valid
