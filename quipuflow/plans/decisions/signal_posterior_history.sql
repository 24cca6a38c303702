-- uses: trading_ledger
SELECT run_id, step, choice, 1 + count(*) FILTER (step_reward > 0) OVER signal AS post_alpha,
       1 + count(*) FILTER (step_reward <= 0) OVER signal AS post_beta,
       post_alpha / (post_alpha + post_beta) AS post_mean
FROM trading_ledger WHERE choice IN (0, 1, 2)
WINDOW signal AS (PARTITION BY run_id, choice ORDER BY step)
