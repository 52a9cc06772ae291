SELECT
    fullvisitorid,
    coalesce(max(totals.transactions) FILTER (totals.newvisits IS NULL) > 0, false)::BIGINT
        AS will_buy_on_return_visit
FROM web_sessions
GROUP BY ALL
