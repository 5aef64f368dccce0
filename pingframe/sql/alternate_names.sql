SELECT geonameid, name1, name2, name3, name4 FROM city_names
