SELECT
    fullvisitorid || visitid AS unique_session_id,
    fullvisitorid,
    visitid,
    count(*) OVER (PARTITION BY fullvisitorid || visitid) AS n_visits,
    count(*) AS n_rows
FROM web_sessions
WHERE fullvisitorid IS NOT NULL AND visitid IS NOT NULL
GROUP BY fullvisitorid, visitid
QUALIFY n_visits > 1
