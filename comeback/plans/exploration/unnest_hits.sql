SELECT
    fullvisitorid,
    visitid,
    date,
    generate_subscripts(hits, 1) AS hit_position,
    unnest(hits).ecommerceaction.action_type AS action_type,
    coalesce(len(unnest(hits).product), 0) AS n_products
FROM web_sessions
