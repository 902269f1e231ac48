SELECT zone_id, period, vintage, received_at,
       CAST(floor((epoch(received_at) - epoch(CAST(vintage AS TIMESTAMP))) / 86400) AS INTEGER) AS delay_days
FROM value_feed
WHERE epoch(received_at) - epoch(CAST(vintage AS TIMESTAMP)) > 45 * 86400
