-- uses: score_outcomes
SELECT
    model,
    count(*) AS n_rows,
    sum(label)::BIGINT AS n_positive,
    (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * (n_rows - n_positive), 0) AS roc_auc,
    ['poor', 'not great', 'fair', 'good'][1 + len([b FOR b IN [0.7, 0.8, 0.9] IF roc_auc > b])]
        AS model_quality
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM score_outcomes
    WINDOW by_score AS (PARTITION BY model ORDER BY score)
)
GROUP BY model
