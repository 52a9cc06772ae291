WITH visits AS (SELECT DISTINCT * FROM visit_log),
hits AS (SELECT DISTINCT * FROM hit_log),
hit_facts AS (
    SELECT
        fullvisitorid,
        visitid,
        count(*) AS n_hits,
        string_agg(coalesce(action_type, '?'), '>' ORDER BY hitnumber) AS action_path
    FROM hits
    GROUP BY ALL
),
product_facts AS (
    SELECT
        fullvisitorid,
        visitid,
        count(*) AS n_products,
        first(v2productname ORDER BY hitnumber, linenumber) AS first_product,
        sum(localproductrevenue)::BIGINT AS revenue_micros
    FROM (SELECT DISTINCT * FROM product_log)
    JOIN hits USING (fullvisitorid, visitid, hitnumber)
    GROUP BY ALL
)
SELECT
    fullvisitorid,
    visitid,
    date,
    pageviews,
    coalesce(n_hits, 0) AS n_hits,
    coalesce(n_products, 0) AS n_products,
    coalesce(action_path, '') AS action_path,
    first_product,
    revenue_micros
FROM visits
LEFT JOIN hit_facts USING (fullvisitorid, visitid)
LEFT JOIN product_facts USING (fullvisitorid, visitid)
