-- uses: valid_scores
SELECT
    model,
    fullvisitorid,
    visitid,
    score,
    row_number() OVER (PARTITION BY model ORDER BY score DESC, fullvisitorid, visitid) AS score_rank
FROM valid_scores
