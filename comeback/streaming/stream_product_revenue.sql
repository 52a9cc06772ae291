SELECT
    v2productname,
    v2productcategory,
    count(*) AS n_lines,
    sum(productquantity)::BIGINT AS units_sold,
    sum(localproductrevenue)::BIGINT AS revenue_micros
FROM (SELECT DISTINCT * FROM product_log)
GROUP BY ALL
