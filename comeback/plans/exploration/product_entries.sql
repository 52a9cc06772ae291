SELECT
    * EXCLUDE (hit),
    hit.ecommerceaction.action_type,
    generate_subscripts(hit.product, 1) AS product_position,
    unnest(hit.product, max_depth := 2)
FROM (
    SELECT * EXCLUDE (hits), generate_subscripts(hits, 1) AS hit_position, unnest(hits) AS hit
    FROM web_sessions
)
