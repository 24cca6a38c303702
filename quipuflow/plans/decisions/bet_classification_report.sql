-- uses: bet_confusion_matrix
WITH margins AS (
    SELECT *, sum(bets) OVER (PARTITION BY run_id, outcome)::BIGINT AS support,
           sum(bets) OVER (PARTITION BY run_id, choice) AS chosen
    FROM bet_confusion_matrix QUALIFY outcome = choice
), classes AS (
    SELECT run_id, outcome::VARCHAR AS line_name, support, coalesce(bets / nullif(chosen, 0), 0) AS precision_score,
           coalesce(bets / nullif(support, 0), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           sum(bets) OVER (PARTITION BY run_id) / sum(support) OVER (PARTITION BY run_id) AS accuracy
    FROM margins
)
FROM classes
UNION ALL
SELECT run_id, 'macro', sum(support)::BIGINT, avg(COLUMNS('_score$')), max(accuracy) FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', sum(support)::BIGINT, sum(COLUMNS('_score$') * support) / sum(support), max(accuracy)
FROM classes GROUP BY run_id
