SELECT geonameid, country_code, admin1_code, region FROM city_region
