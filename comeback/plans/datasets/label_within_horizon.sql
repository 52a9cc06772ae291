WITH visitors AS (
    SELECT
        fullvisitorid,
        min(visitstarttime) FILTER (totals.newvisits = 1) AS first_start,
        list(visitstarttime) FILTER (totals.transactions > 0 AND totals.newvisits IS NULL) AS times,
        max(max(visitstarttime)) OVER () AS data_end
    FROM web_sessions
    WHERE fullvisitorid IS NOT NULL AND visitstarttime IS NOT NULL
    GROUP BY fullvisitorid
)
SELECT
    fullvisitorid,
    first_start,
    (times IS NOT NULL)::BIGINT AS label_ever,
    CASE
        WHEN len([t FOR t IN times IF t - first_start BETWEEN 1 AND 2592000]) > 0 THEN 1
        WHEN data_end - first_start >= 2592000 THEN 0
    END::BIGINT AS label_30d
FROM visitors
WHERE first_start IS NOT NULL
