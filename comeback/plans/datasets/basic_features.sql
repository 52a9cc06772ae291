-- uses: split_visits, return_buyer_label
SELECT
    split,
    coalesce(totals.bounces, 0) AS bounces,
    coalesce(totals.timeonsite, 0) AS time_on_site,
    will_buy_on_return_visit
FROM split_visits
JOIN return_buyer_label USING (fullvisitorid)
WHERE split <> 'score'
