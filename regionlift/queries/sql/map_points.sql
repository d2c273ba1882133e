SELECT 'city' AS layer, NULL::BIGINT AS store_id, region, city AS name, tv_region, lat, lng, sessions, revenue
FROM (SELECT region, city, tv_region, lat, lng, {measures} FROM placed GROUP BY ALL)
UNION ALL
SELECT 'store', store_id, NULL, store_name, NULL, lat, lng, NULL, NULL FROM usable_stores
