WITH starts AS (
    SELECT fullvisitorid, min(visitstarttime) AS start
    FROM web_sessions
    WHERE totals.newvisits = 1
    GROUP BY ALL
),
spans AS (
    SELECT fullvisitorid, start, min(visitstarttime) AS purchase
    FROM web_sessions
    JOIN starts USING (fullvisitorid)
    WHERE totals.transactions > 0 AND totals.newvisits IS NULL AND visitstarttime >= start
    GROUP BY ALL
),
buyers AS (
    SELECT
        fullvisitorid,
        (purchase - start) // 86400 AS n_days,
        count(DISTINCT visitstarttime) FILTER (visitstarttime > start AND visitstarttime < purchase)
            AS visits_between
    FROM spans
    JOIN web_sessions USING (fullvisitorid)
    GROUP BY ALL
)
SELECT
    n_days,
    count(*) AS n_visitors,
    sum(count(*)) OVER (ORDER BY n_days) / sum(count(*)) OVER () AS cumulative_share,
    avg(visits_between) AS mean_visits_between
FROM buyers
GROUP BY n_days
