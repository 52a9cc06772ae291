SELECT fullvisitorid, (sum(count(*)) OVER ())::BIGINT AS n_total, count(*) AS n_sessions
FROM web_sessions
WHERE fullvisitorid IS NOT NULL
GROUP BY fullvisitorid
QUALIFY n_sessions * 200 >= n_total
