-- uses: ranked_outcomes
SELECT
    model,
    n_rows,
    n_positive,
    place AS targeted,
    n_reached,
    n_reached / place AS hit_rate,
    n_reached / nullif(n_positive, 0) AS capture,
    n_positive / n_rows AS base_rate,
    hit_rate / nullif(base_rate, 0) AS lift
FROM ranked_outcomes
WHERE place = (n_rows * 6 + 99) // 100
