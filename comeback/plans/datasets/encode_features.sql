-- uses: session_features
WITH numbers AS (
    SELECT
        split,
        feature,
        value,
        coalesce(avg(value) FILTER (split = 'train') OVER (PARTITION BY feature), 0) AS fill
    FROM session_features UNPIVOT INCLUDE NULLS (
        value FOR feature IN (latest_ecommerce_progress, bounces, time_on_site, pageviews)
    )
),
texts AS (
    SELECT
        split, feature, value, bool_or(split = 'train') OVER (PARTITION BY feature, value) AS seen
    FROM session_features UNPIVOT INCLUDE NULLS (
        value FOR feature IN (source, medium, channelgrouping, devicecategory, country)
    )
),
inputs AS (
    SELECT split, feature, 'numeric' AS kind, fill, coalesce(value, fill) AS amount FROM numbers
    UNION ALL BY NAME
    SELECT
        split, feature, if(seen, 'level', 'unseen') AS kind, if(seen, value, NULL) AS level,
        1 AS amount
    FROM texts
    UNION ALL BY NAME
    SELECT
        unnest(['source', 'medium', 'channelgrouping', 'devicecategory', 'country']) AS feature,
        'unseen' AS kind
    UNION ALL BY NAME
    SELECT
        unnest(['latest_ecommerce_progress', 'bounces', 'time_on_site', 'pageviews']) AS feature,
        'numeric' AS kind
)
SELECT
    feature,
    kind,
    level,
    if(kind = 'numeric', coalesce(max(fill), 0), NULL) AS fill,
    coalesce(sum(amount) FILTER (split = 'train'), 0) AS train_sum,
    coalesce(sum(amount) FILTER (split = 'eval'), 0) AS eval_sum,
    coalesce(sum(amount) FILTER (split = 'score'), 0) AS score_sum
FROM inputs
GROUP BY feature, kind, level
