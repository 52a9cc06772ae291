-- uses: return_buyer_label
SELECT
    row_number() OVER (ORDER BY time_on_site DESC, fullvisitorid, visitid NULLS LAST, bounces)
        AS place,
    *
FROM (
    SELECT DISTINCT
        fullvisitorid,
        visitid,
        coalesce(totals.bounces, 0) AS bounces,
        coalesce(totals.timeonsite, 0) AS time_on_site
    FROM web_sessions
    WHERE totals.newvisits = 1
)
JOIN return_buyer_label USING (fullvisitorid)
QUALIFY place <= 10
