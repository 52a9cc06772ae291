-- uses: score_outcomes
SELECT DISTINCT
    model,
    score AS threshold,
    (sum(label) OVER at_or_above)::BIGINT AS tp,
    (sum(1 - label) OVER at_or_above)::BIGINT AS fp,
    tp / nullif(sum(label) OVER (PARTITION BY model), 0) AS tpr,
    fp / nullif(sum(1 - label) OVER (PARTITION BY model), 0) AS fpr
FROM score_outcomes
WINDOW at_or_above AS (PARTITION BY model ORDER BY score DESC)
