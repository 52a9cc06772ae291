SELECT
    if(grouping(month) = 0, 'm', '-')
        || if(grouping(channelgrouping) = 0, 'c', '-')
        || if(grouping(devicecategory) = 0, 'd', '-') AS grouped_by,
    month,
    channelgrouping,
    devicecategory,
    count(DISTINCT fullvisitorid) AS total_visitors,
    count(DISTINCT fullvisitorid) FILTER (totals.transactions IS NOT NULL) AS total_purchasers,
    total_purchasers / total_visitors AS conversion_rate
FROM (SELECT *, left(date, 6) AS month, device.devicecategory FROM web_sessions)
WHERE fullvisitorid IS NOT NULL
GROUP BY CUBE (month, channelgrouping, devicecategory)
HAVING count(*) > 0
