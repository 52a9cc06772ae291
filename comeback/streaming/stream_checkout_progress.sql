SELECT
    fullvisitorid,
    visitid,
    count(DISTINCT hitnumber) AS n_hits,
    max(if(regexp_full_match(action_type, '[0-9]{1,9}'), action_type::BIGINT, NULL))
        AS latest_ecommerce_progress,
    epoch_us(max(hit_time)) - epoch_us(min(hit_time)) AS duration_micros
FROM hit_log
GROUP BY ALL
