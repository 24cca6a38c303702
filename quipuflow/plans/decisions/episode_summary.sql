-- uses: bet_confusion_matrix, trading_run_results
WITH scores AS (
    SELECT 'bet' AS kind, sum(bets)::DOUBLE AS score FROM bet_confusion_matrix WHERE outcome = choice GROUP BY run_id
    UNION ALL SELECT 'trade', final_wealth FROM trading_run_results
)
SELECT kind, count(*) AS runs, avg(score) AS mean_score, stddev_pop(score) AS std_score,
       min(score) AS min_score, max(score) AS max_score
FROM scores GROUP BY kind
