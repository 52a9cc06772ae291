-- uses: feature_buckets
SELECT
    feature,
    bucket,
    count(*) AS n_rows,
    sum(label)::BIGINT AS n_positive,
    avg(label) AS rate,
    avg(label) / nullif((SELECT avg(label) FROM feature_buckets WHERE split = 'train'), 0) AS lift
FROM feature_buckets
WHERE split = 'train'
GROUP BY feature, bucket
