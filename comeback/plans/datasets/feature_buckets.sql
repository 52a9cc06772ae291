-- uses: session_features
SELECT split, label, feature, bucket
FROM (
    SELECT
        split,
        will_buy_on_return_visit AS label,
        latest_ecommerce_progress::VARCHAR AS latest_ecommerce_progress,
        bounces::VARCHAR AS bounces,
        floor(time_on_site / 60)::BIGINT::VARCHAR AS time_on_site,
        pageviews::VARCHAR AS pageviews,
        source, medium, channelgrouping, devicecategory, country
    FROM session_features
) UNPIVOT INCLUDE NULLS (bucket FOR feature IN (COLUMNS(* EXCLUDE (split, label))))
