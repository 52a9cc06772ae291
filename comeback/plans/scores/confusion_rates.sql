-- uses: score_outcomes
SELECT
    model,
    count(*) FILTER (label = 1 AND score > 0.5) AS tp,
    count(*) FILTER (label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (label = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (label = 0 AND score <= 0.5) AS tn,
    tp / nullif(tp + fn, 0) AS tpr,
    fp / nullif(fp + tn, 0) AS fpr
FROM score_outcomes
GROUP BY model
