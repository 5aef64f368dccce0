SELECT country_code FROM starlink_cc
