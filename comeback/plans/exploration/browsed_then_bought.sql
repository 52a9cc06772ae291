-- uses: product_entries
WITH browsed AS (
    SELECT fullvisitorid, v2productname FROM product_entries
    WHERE totals.newvisits = 1 AND regexp_full_match(action_type, '[1-5]')
    EXCEPT
    SELECT fullvisitorid, v2productname FROM product_entries
    WHERE totals.newvisits = 1 AND action_type = '6'
),
bought_later AS (
    SELECT DISTINCT fullvisitorid, v2productname, true AS bought FROM product_entries
    WHERE totals.newvisits IS NULL AND action_type = '6'
)
SELECT
    v2productname,
    count(*) AS n_browsers,
    count(bought) AS n_bought_later,
    n_bought_later / n_browsers AS rate
FROM browsed
LEFT JOIN bought_later USING (fullvisitorid, v2productname)
WHERE fullvisitorid IS NOT NULL AND v2productname IS NOT NULL
GROUP BY v2productname
