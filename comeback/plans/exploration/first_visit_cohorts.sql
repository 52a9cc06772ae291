WITH dated AS (
    SELECT *, date_trunc('month', try_strptime(date, '%Y%m%d')) AS month
    FROM web_sessions
    WHERE fullvisitorid IS NOT NULL AND regexp_full_match(date, '[0-9]{8}') AND month IS NOT NULL
),
members AS (
    SELECT
        fullvisitorid,
        min(month) AS first_month,
        count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM dated
    WHERE totals.newvisits = 1
    GROUP BY fullvisitorid
)
SELECT
    strftime(first_month, '%Y%m') AS cohort,
    date_diff('month', first_month, month) AS months_later,
    cohort_size,
    count(DISTINCT fullvisitorid) AS n_returned,
    count(DISTINCT fullvisitorid) FILTER (totals.transactions > 0) AS n_bought,
    n_bought / cohort_size AS buy_rate
FROM dated
JOIN members USING (fullvisitorid)
WHERE totals.newvisits IS NULL AND month >= first_month
GROUP BY cohort, months_later, cohort_size
