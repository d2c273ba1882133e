SELECT * FROM location_mart
