WITH winners AS (
    SELECT * EXCLUDE (update_id, received_at)
    FROM session_updates
    WHERE fullvisitorid IS NOT NULL AND visitid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fullvisitorid, visitid ORDER BY received_at DESC, update_id DESC
    ) = 1
)
SELECT *, true AS updated FROM winners
UNION ALL BY NAME
SELECT *, false AS updated FROM web_sessions ANTI JOIN winners USING (fullvisitorid, visitid)
