-- uses: ranked_outcomes
WITH sizes AS (
    SELECT model, top_percent, (n_rows * top_percent + 99) // 100 AS place
    FROM (SELECT *, unnest(range(1, 101)) AS top_percent FROM ranked_outcomes WHERE place = 1)
)
SELECT
    model,
    top_percent,
    place AS targeted,
    score AS cutoff,
    n_reached,
    n_reached / nullif(n_positive, 0) AS capture,
    (n_reached / place) / nullif(n_positive / n_rows, 0) AS lift
FROM sizes
JOIN ranked_outcomes USING (model, place)
