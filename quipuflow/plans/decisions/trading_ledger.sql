WITH holdings AS (
    SELECT run_id, step, choice, price, lead(price) OVER run AS next_price,
           coalesce(arg_max(choice // 2, step) FILTER (choice IN (0, 2)) OVER run, 0) AS shares
    FROM (SELECT DISTINCT * FROM decision_log WHERE kind = 'trade' AND isfinite(price))
    WINDOW run AS (PARTITION BY run_id ORDER BY step)
), trades AS (
    SELECT *, shares - lag(shares, 1, 0) OVER (PARTITION BY run_id ORDER BY step) AS traded
    FROM holdings WHERE next_price IS NOT NULL
), balances AS (
    SELECT *, 100 - sum(traded * price + abs(traded) * 0.05) OVER (PARTITION BY run_id ORDER BY step) AS balance,
           balance + shares * next_price AS worth
    FROM trades
)
SELECT run_id, step, choice, price, next_price, traded, shares, round(balance, 6) AS cash, round(worth, 6) AS wealth,
       round(worth - lag(worth, 1, 100) OVER (PARTITION BY run_id ORDER BY step), 6) AS step_reward
FROM balances
