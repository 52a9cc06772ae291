-- uses: score_outcomes
SELECT
    model,
    len([tenth FOR tenth IN range(1, 10) IF tenth / 10 <= score]) AS band,
    count(*) AS n_rows,
    sum(label)::BIGINT AS n_positive,
    avg(score) AS mean_score,
    avg(label) AS observed_rate,
    avg((score - label) ** 2) AS squared_error
FROM score_outcomes
GROUP BY model, band
