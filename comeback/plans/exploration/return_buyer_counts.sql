-- uses: return_buyer_label
SELECT count(fullvisitorid) AS total_visitors, will_buy_on_return_visit
FROM return_buyer_label
GROUP BY ALL
