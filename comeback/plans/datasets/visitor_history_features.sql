WITH visits AS (
    SELECT
        fullvisitorid,
        visitstarttime,
        max(totals.transactions) > 0 AS bought,
        max(coalesce(totals.timeonsite, 0)) AS seconds
    FROM web_sessions
    WHERE fullvisitorid IS NOT NULL AND visitstarttime IS NOT NULL
    GROUP BY ALL
)
SELECT
    fullvisitorid,
    visitstarttime,
    count(*) OVER past AS prior_visits,
    count(*) FILTER (bought) OVER past AS prior_purchases,
    coalesce(sum(seconds) OVER past, 0)::BIGINT AS prior_time_on_site,
    count(*) OVER (by_time RANGE BETWEEN 2592000 PRECEDING AND 1 PRECEDING) AS visits_30d,
    visitstarttime - lag(visitstarttime) OVER by_time AS seconds_since_previous
FROM visits
WINDOW
    by_time AS (PARTITION BY fullvisitorid ORDER BY visitstarttime),
    past AS (by_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
