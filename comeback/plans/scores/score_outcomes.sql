-- uses: valid_scores, return_buyer_label
SELECT model, fullvisitorid, visitid, score, will_buy_on_return_visit AS label
FROM valid_scores
JOIN return_buyer_label USING (fullvisitorid)
