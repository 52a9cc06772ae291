SELECT
    fullvisitorid,
    (count(*) FILTER (bought) > 0)::BIGINT AS will_buy_on_return_visit,
    min(visitstarttime) FILTER (totals.newvisits = 1) AS first_start,
    min(visitstarttime) FILTER (bought) AS purchase_start
FROM (SELECT *, totals.transactions > 0 AND totals.newvisits IS NULL AS bought FROM web_sessions)
WHERE fullvisitorid IS NOT NULL
GROUP BY fullvisitorid
