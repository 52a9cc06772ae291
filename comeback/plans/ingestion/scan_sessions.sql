SELECT
    fullvisitorid,
    visitid,
    date,
    totals.pageviews,
    coalesce(len(hits), 0) AS n_hits,
    coalesce(len(entries), 0) AS n_products,
    coalesce(array_to_string([coalesce(h.ecommerceaction.action_type, '?') FOR h IN hits], '>'), '')
        AS action_path,
    entries[1].v2productname AS first_product,
    list_sum([entry.localproductrevenue FOR entry IN entries])::BIGINT AS revenue_micros
FROM (SELECT *, flatten([h.product FOR h IN hits]) AS entries FROM web_sessions)
