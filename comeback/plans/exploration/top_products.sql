-- uses: product_entries
SELECT
    v2productname,
    v2productcategory,
    sum(productquantity)::BIGINT AS units_sold,
    round(sum(localproductrevenue)::DECIMAL(30, 0) * 0.000001, 2)::DOUBLE AS revenue
FROM product_entries
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, v2productname NULLS LAST, v2productcategory NULLS LAST
LIMIT 5
