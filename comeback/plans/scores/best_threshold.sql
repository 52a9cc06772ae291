-- uses: roc_curve
SELECT DISTINCT ON (model) model, threshold, tp + fp AS n_selected, tpr, fpr
FROM (
    SELECT *, tp * max(fp) OVER (PARTITION BY model) - fp * max(tp) OVER (PARTITION BY model) AS gap
    FROM roc_curve
    WHERE tpr IS NOT NULL AND fpr IS NOT NULL
)
ORDER BY gap DESC, threshold DESC
