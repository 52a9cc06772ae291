-- uses: return_buyer_label
WITH visits AS (
    SELECT
        fullvisitorid,
        visitid,
        device.devicecategory,
        max(hit.ecommerceaction.action_type)::BIGINT AS progress
    FROM (SELECT *, unnest(hits) AS hit FROM web_sessions)
    WHERE totals.newvisits = 1
        AND visitid IS NOT NULL
        AND regexp_full_match(hit.ecommerceaction.action_type, '[0-6]')
    GROUP BY ALL
),
stages AS (
    SELECT
        devicecategory,
        stage,
        count(*) FILTER (progress >= stage) AS n_reached,
        count(*) FILTER (progress = stage) AS n_stopped,
        count(*) FILTER (progress = stage AND will_buy_on_return_visit = 1) AS n_return_buyers
    FROM (SELECT *, unnest(range(7)) AS stage FROM visits)
    JOIN return_buyer_label USING (fullvisitorid)
    GROUP BY ALL
)
SELECT
    *,
    n_reached / nullif(lag(n_reached) OVER (PARTITION BY devicecategory ORDER BY stage), 0)
        AS step_rate
FROM stages
