SELECT airport_code, country_code, airport_city FROM clean_airports
