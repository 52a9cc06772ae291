-- uses: feature_buckets
WITH counts AS (
    SELECT
        feature,
        later,
        count(*) FILTER (split = 'train') AS n_train,
        count(*) FILTER (split = later) AS n_later,
        sum(n_train) OVER (PARTITION BY feature, later) AS all_train,
        sum(n_later) OVER (PARTITION BY feature, later) AS all_later
    FROM (SELECT *, unnest(['eval', 'score']) AS later FROM feature_buckets)
    WHERE split IN ('train', later)
    GROUP BY feature, later, bucket
)
SELECT
    feature,
    later AS split,
    count(*) AS n_buckets,
    sum(if(n_train = 0, n_later, 0))::BIGINT AS n_unseen,
    sum(abs(n_later / all_later - n_train / all_train)) / 2 AS distance
FROM counts
WHERE all_train > 0 AND all_later > 0
GROUP BY feature, later
