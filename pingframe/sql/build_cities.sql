SELECT name, asciiname, name1, name2, name3, name4, region, country_code FROM city_table
