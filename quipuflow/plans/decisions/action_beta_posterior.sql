-- uses: trading_ledger
SELECT run_id, signal AS choice, 1 + count(*) FILTER (given = signal AND step_reward > 0) AS post_alpha,
       1 + count(*) FILTER (given = signal AND step_reward <= 0) AS post_beta,
       post_alpha / (post_alpha + post_beta) AS post_mean
FROM (SELECT run_id, choice AS given, step_reward, unnest([0, 1, 2]) AS signal FROM trading_ledger)
GROUP BY run_id, signal
