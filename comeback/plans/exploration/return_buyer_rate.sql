-- uses: return_buyer_label
SELECT
    count(fullvisitorid) AS total_visitors,
    count(fullvisitorid) FILTER (will_buy_on_return_visit = 1) AS return_buyers,
    return_buyers / nullif(total_visitors, 0) AS share,
    return_buyers / nullif(total_visitors - return_buyers, 0) AS odds
FROM return_buyer_label
