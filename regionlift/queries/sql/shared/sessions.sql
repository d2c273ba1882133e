flat_events AS (
    SELECT
        strptime(event_date, '%Y%m%d')::DATE AS dt, user_pseudo_id, event_timestamp, event_name,
        list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
        geo.country, geo.region, geo.city,
        coalesce(
            list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.string_value,
            list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.int_value::VARCHAR
        ) AS engaged,
        ecommerce.purchase_revenue,
        collected_traffic_source.manual_source AS src,
        collected_traffic_source.manual_medium AS med,
        collected_traffic_source.gclid,
        user_pseudo_id || '-' || sid AS session_id,
        event_name = 'purchase' AS is_purchase,
        if(event_name = 'purchase', coalesce(ecommerce.purchase_revenue, 0), 0)::DECIMAL(38, 6) AS amount,
        ecommerce.transaction_id, device.category AS device, landed_at, table_suffix
    FROM source_rows
),
rolled_up AS (
    SELECT dt, session_id, any_value(user_pseudo_id) AS user_pseudo_id, any_value(sid) AS sid,
        coalesce(max(nullif(country, '(not set)')), '(not set)') AS country,
        coalesce(max(nullif(region, '(not set)')), '(not set)') AS region,
        coalesce(max(nullif(city, '(not set)')), '(not set)') AS city,
        (count(*) FILTER (engaged = '1') > 0)::INT AS engaged,
        (count(*) FILTER (event_name = 'first_visit') > 0)::INT AS is_new_user,
        count(*) FILTER (is_purchase) AS transactions,
        sum(amount) AS exact_revenue,
        count(*) AS n_events
    FROM flat_events WHERE sid IS NOT NULL GROUP BY dt, session_id
),
first_touches AS (
    SELECT dt, session_id, src, med, gclid, count(*) OVER (PARTITION BY dt, session_id) AS touches
    FROM flat_events
    WHERE sid IS NOT NULL AND coalesce(src, med, gclid) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dt, session_id
        ORDER BY event_timestamp NULLS FIRST, src NULLS FIRST, med NULLS FIRST, gclid NULLS FIRST
    ) = 1
),
-- The sources and mediums that stand for each channel, in order of precedence.
labelled AS (
    SELECT r.*, src, med, gclid, coalesce(touches, 0) AS touches, c.lat, c.lng,
        lower(coalesce(src, '')) AS s, lower(coalesce(med, '')) AS m,
        if(country = 'United Kingdom', coalesce(c.tv_region, 'UK - Other'), 'Non-UK') AS tv_region,
        (
            SELECT name FROM (VALUES
                (1, 'Paid Search', gclid IS NOT NULL),
                (2, 'Paid Search', m IN ('cpc', 'ppc', 'paidsearch') AND s ~ '(?s).*(google|bing|yahoo|duckduckgo).*'),
                (3, 'Paid Social', m IN ('cpc', 'ppc', 'paid', 'paid_social', 'paidsocial', 'paid-social')
                    AND (s IN ('fb', 'ig') OR s ~ '(?s).*(facebook|instagram|meta|pinterest|tiktok|snapchat).*')),
                (4, 'Display', m IN ('display', 'banner', 'cpm', 'interstitial')),
                (5, 'Organic Search', m = 'organic'),
                (6, 'Organic Social', m IN ('social', 'social-network', 'social-media', 'sm')
                    OR s ~ '(?s).*(facebook|instagram|pinterest|tiktok|linkedin|twitter|t[.]co|youtube).*'),
                (7, 'Email', m = 'email' OR s ~ '(?s).*(mail|ometria).*'),
                (8, 'Affiliates', m IN ('affiliate', 'affiliates')),
                (9, 'Referral', m = 'referral'),
                (10, 'Direct', coalesce(src, '(direct)') = '(direct)'),
                (11, 'Other', true)
            ) rules(precedence, name, applies)
            WHERE applies ORDER BY precedence LIMIT 1
        ) AS channel
    FROM rolled_up r
    LEFT JOIN first_touches t ON t.dt = r.dt AND t.session_id IS NOT DISTINCT FROM r.session_id
    LEFT JOIN used_map c ON country = 'United Kingdom' AND c.region = r.region AND c.city = r.city
),
location_mart AS (SELECT dt AS date, country, region, city, tv_region, {measures} FROM labelled GROUP BY ALL),
channel_mart AS (
    SELECT * EXCLUDE (new_users) FROM (SELECT dt AS date, tv_region, channel, {measures} FROM labelled GROUP BY ALL)
),
stacked_marts AS (
    SELECT 'geo_daily' AS mart, date, country, region, city, tv_region, '(all)' AS channel,
        sessions, users, new_users, engaged_sessions, transactions, revenue
    FROM location_mart
    UNION ALL
    SELECT 'geo_channel_daily', date, '(all)', '(all)', '(all)', tv_region, channel,
        sessions, users, NULL, engaged_sessions, transactions, revenue
    FROM channel_mart
)
