SELECT * FROM city_map
