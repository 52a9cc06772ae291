-- uses: valid_scores, return_buyer_label
WITH best AS (
    SELECT DISTINCT ON (fullvisitorid) fullvisitorid, visitid, score
    FROM valid_scores
    WHERE model = 'scorer_3'
    ORDER BY score DESC, visitid
)
SELECT *, row_number() OVER (ORDER BY score DESC, fullvisitorid) AS score_rank
FROM best
ANTI JOIN (FROM return_buyer_label WHERE will_buy_on_return_visit = 1) USING (fullvisitorid)
QUALIFY score_rank <= (count(*) OVER () * 6 + 99) // 100
