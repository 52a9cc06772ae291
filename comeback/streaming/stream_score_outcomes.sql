-- uses: valid_scores
SELECT
    model,
    strftime(scored_at, '%Y%m%d') AS score_day,
    count(*) AS n_scored,
    count(*) FILTER (converted) AS n_converted,
    avg(score) AS mean_score,
    n_converted / n_scored AS observed_rate
FROM (
    SELECT
        *,
        EXISTS (
            FROM web_sessions AS visit
            WHERE visit.fullvisitorid = sent.fullvisitorid
                AND visit.totals.transactions > 0
                AND visit.totals.newvisits IS NULL
                AND visit.visitstarttime * 1000000 - epoch_us(sent.scored_at)
                    BETWEEN 1 AND 2592000000000
        ) AS converted
    FROM valid_scores AS sent
)
GROUP BY model, score_day
