WITH firsts AS (
    SELECT DISTINCT ON (fullvisitorid) fullvisitorid, channelgrouping AS first_channel
    FROM web_sessions
    WHERE totals.newvisits = 1
    ORDER BY visitstarttime NULLS LAST, channelgrouping NULLS LAST
)
SELECT
    first_channel,
    channelgrouping AS purchase_channel,
    count(DISTINCT fullvisitorid) AS n_buyers,
    count(*) AS n_purchases,
    coalesce(
        sum(list_sum([list_sum([p.localproductrevenue FOR p IN h.product]) FOR h IN hits])), 0
    )::BIGINT AS revenue_micros
FROM web_sessions
JOIN firsts USING (fullvisitorid)
WHERE totals.transactions > 0 AND totals.newvisits IS NULL
GROUP BY first_channel, channelgrouping
