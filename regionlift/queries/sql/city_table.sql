SELECT region, city, row_number() OVER (ORDER BY sessions DESC, region, city)::INT AS position,
    * EXCLUDE (region, city), {rates}
FROM (SELECT region, city, tv_region, {measures} FROM placed GROUP BY ALL)
QUALIFY position <= 400
