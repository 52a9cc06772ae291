-- uses: score_outcomes
WITH segments AS (
    SELECT DISTINCT
        fullvisitorid,
        visitid,
        unnest(['channelgrouping', 'devicecategory', 'country']) AS dimension,
        unnest([channelgrouping, device.devicecategory, geonetwork.country]) AS segment
    FROM web_sessions
)
SELECT
    model,
    dimension,
    segment,
    count(*) AS n_rows,
    sum(label)::BIGINT AS n_positive,
    (sum(label * mid_rank) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * (n_rows - n_positive), 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM score_outcomes
    JOIN segments USING (fullvisitorid, visitid)
    WINDOW by_score AS (PARTITION BY model, dimension, segment ORDER BY score)
)
GROUP BY model, dimension, segment
