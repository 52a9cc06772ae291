SELECT
    CASE
        WHEN date >= '20160801' AND date <= '20170430' THEN 'train'
        WHEN date >= '20170501' AND date <= '20170630' THEN 'eval'
        WHEN date >= '20170701' AND date <= '20170801' THEN 'score'
    END AS split,
    *
FROM web_sessions
WHERE totals.newvisits = 1 AND split IS NOT NULL
