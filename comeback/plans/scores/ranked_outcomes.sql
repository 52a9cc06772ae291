-- uses: score_outcomes
SELECT
    *,
    row_number() OVER best_first AS place,
    (sum(label) OVER best_first)::BIGINT AS n_reached,
    count(*) OVER (PARTITION BY model) AS n_rows,
    (sum(label) OVER (PARTITION BY model))::BIGINT AS n_positive
FROM score_outcomes
WINDOW best_first AS (PARTITION BY model ORDER BY score DESC, fullvisitorid, visitid)
