-- uses: split_visits, return_buyer_label
SELECT
    split,
    fullvisitorid || if(split = 'score', '-', '') || visitid AS unique_session_id,
    will_buy_on_return_visit,
    max(if(regexp_full_match(action, '[0-9]{1,9}'), action::BIGINT, NULL))
        AS latest_ecommerce_progress,
    coalesce(totals.bounces, 0) AS bounces,
    coalesce(totals.timeonsite, 0) AS time_on_site,
    totals.pageviews,
    trafficsource.source,
    trafficsource.medium,
    channelgrouping,
    device.devicecategory,
    coalesce(geonetwork.country, '') AS country
FROM (SELECT *, unnest(hits).ecommerceaction.action_type AS action FROM split_visits)
JOIN return_buyer_label USING (fullvisitorid)
GROUP BY ALL
