-- uses: updated_sessions
SELECT
    date,
    count(*) AS n_sessions,
    count(*) FILTER (updated) AS n_updated,
    coalesce(sum(len(hits)), 0)::BIGINT AS n_hits,
    coalesce(sum(totals.transactions), 0)::BIGINT AS transactions,
    coalesce(
        sum(list_sum([list_sum([p.localproductrevenue FOR p IN h.product]) FOR h IN hits])), 0
    )::BIGINT AS revenue_micros
FROM updated_sessions
GROUP BY date
