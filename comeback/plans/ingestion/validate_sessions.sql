WITH flagged AS (
    SELECT
        fullvisitorid IS NULL AS null_visitor,
        visitid IS NULL AS null_visit,
        NOT coalesce(
            regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL, false
        ) AS bad_date,
        totals IS NULL AS null_totals,
        totals.newvisits <> 1 AS odd_newvisits,
        totals.transactions < 1 AS odd_transactions,
        coalesce(len(hits), 0) = 0 AS no_hits,
        len([
            1 FOR h IN hits
            IF NOT regexp_full_match(coalesce(h.ecommerceaction.action_type, ''), '[0-9]{1,9}')
        ]) > 0 AS bad_action,
        fullvisitorid IS NOT NULL AND visitid IS NOT NULL
            AND count(*) OVER (PARTITION BY fullvisitorid, visitid) > 1 AS repeated_key
    FROM web_sessions
),
counted AS (
    SELECT count(*) AS n_rows, count(nullif(COLUMNS(*), false)) FROM flagged
)
SELECT check_name, n_rows, n_failed
FROM counted UNPIVOT (n_failed FOR check_name IN (COLUMNS(* EXCLUDE (n_rows))))
