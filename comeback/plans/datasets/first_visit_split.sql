-- uses: split_visits
SELECT split, fullvisitorid, visitid, date FROM split_visits
