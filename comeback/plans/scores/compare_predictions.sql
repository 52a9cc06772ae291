-- uses: valid_scores
SELECT
    fullvisitorid,
    visitid,
    a.score AS prob_a,
    b.score AS prob_b,
    b.score - a.score AS delta,
    (a.score > 0.5) = (b.score > 0.5) AS agree
FROM valid_scores AS a
JOIN valid_scores AS b USING (fullvisitorid, visitid)
WHERE a.model = 'scorer_2' AND b.model = 'scorer_3'
