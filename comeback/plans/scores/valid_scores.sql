SELECT DISTINCT * FROM outside_scores WHERE score BETWEEN 0 AND 1
