-- uses: product_entries
WITH sold AS (
    SELECT
        coalesce(geonetwork.country, '') AS country,
        v2productname,
        v2productcategory,
        sum(productquantity)::BIGINT AS units_sold,
        sum(localproductrevenue)::BIGINT AS revenue_micros
    FROM product_entries
    GROUP BY ALL
    HAVING revenue_micros > 0
)
SELECT
    country,
    row_number() OVER (
        PARTITION BY country
        ORDER BY revenue_micros DESC, v2productname NULLS LAST, v2productcategory NULLS LAST
    ) AS place,
    * EXCLUDE (country),
    revenue_micros / sum(revenue_micros) OVER (PARTITION BY country) AS revenue_share
FROM sold
QUALIFY place <= 5
