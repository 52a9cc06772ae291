-- uses: return_buyer_label, updated_sessions
SELECT fullvisitorid, will_buy_on_return_visit AS old_label, new_label
FROM (
    SELECT
        fullvisitorid,
        coalesce(max(totals.transactions) FILTER (totals.newvisits IS NULL) > 0, false)::BIGINT
            AS new_label
    FROM updated_sessions
    GROUP BY ALL
)
LEFT JOIN return_buyer_label USING (fullvisitorid)
WHERE fullvisitorid IS NOT NULL AND old_label IS DISTINCT FROM new_label
