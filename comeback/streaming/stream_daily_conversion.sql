SELECT
    date,
    count(DISTINCT fullvisitorid) AS total_visitors,
    count(DISTINCT fullvisitorid) FILTER (totals.transactions IS NOT NULL) AS total_purchasers,
    total_purchasers / total_visitors AS conversion_rate
FROM web_sessions
WHERE fullvisitorid IS NOT NULL AND date IS NOT NULL
GROUP BY date
