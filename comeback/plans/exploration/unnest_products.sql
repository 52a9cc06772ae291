-- uses: product_entries
SELECT
    fullvisitorid, visitid, date, hit_position, product_position, action_type,
    v2productname, v2productcategory, productquantity, localproductrevenue
FROM product_entries
