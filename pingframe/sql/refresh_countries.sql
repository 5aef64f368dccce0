SELECT country_code FROM countries
