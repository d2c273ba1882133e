WITH pool AS (
    SELECT *, 1::BIGINT << (row_number() OVER (PARTITION BY flight_id ORDER BY tv_region) - 1) AS flag
    FROM member_sessions
),
masks AS (
    SELECT flight_id, sum(flag) FILTER (arm = 'test')::BIGINT AS real_mask, unnest(range(sum(flag)::BIGINT + 1)) AS mask
    FROM pool GROUP BY flight_id
),
splits AS (
    SELECT flight_id, mask, mask = real_mask AS is_real,
        sum(if(mask & flag > 0, in_baseline, 0)) AS tb, sum(if(mask & flag = 0, in_baseline, 0)) AS cb,
        sum(if(mask & flag > 0, in_flight, 0)) AS tf, sum(if(mask & flag = 0, in_flight, 0)) AS cf,
        tb > 0 AND cb > 0 AND cf > 0 AS defined
    FROM masks JOIN pool USING (flight_id) WHERE bit_count(mask) = bit_count(real_mask) GROUP BY flight_id, mask,
    is_real
)
SELECT flight_id, any_value(if(r.defined, r.tf * r.cb / (r.tb * r.cf) - 1, NULL)) AS uplift,
    count(*) FILTER (s.defined) AS splits,
    if(any_value(r.defined), count(*) FILTER (s.defined AND s.tf * s.cb * r.tb * r.cf >= r.tf * r.cb * s.tb * s.cf),
        NULL) AS as_high,
    as_high / splits AS p_value
FROM splits s JOIN (FROM splits WHERE is_real) r USING (flight_id) GROUP BY flight_id
