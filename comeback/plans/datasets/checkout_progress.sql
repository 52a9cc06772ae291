SELECT
    fullvisitorid || '-' || visitid AS unique_session_id,
    max(if(regexp_full_match(action, '[0-9]{1,9}'), action::BIGINT, NULL))
        AS latest_ecommerce_progress
FROM (SELECT *, unnest(hits).ecommerceaction.action_type AS action FROM web_sessions)
WHERE unique_session_id IS NOT NULL
GROUP BY ALL
