WITH {confusion},
classes AS (
    SELECT target, model, fold, line,
        coalesce(correct / nullif(predicted, 0), 0) AS precision,
        coalesce(correct / nullif(support, 0), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        support
    FROM (
        SELECT *, '0' AS line, tn AS correct, tn + fn AS predicted, tn + fp AS support FROM confusion
        UNION ALL SELECT *, '1', tp, tp + fp, tp + fn FROM confusion
    )
)
SELECT * FROM classes
UNION ALL
SELECT target, model, fold, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes
GROUP BY ALL
UNION ALL
SELECT target, model, fold, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes
GROUP BY ALL
