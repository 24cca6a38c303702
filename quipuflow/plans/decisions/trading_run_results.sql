-- uses: trading_ledger
WITH holdings AS (
    SELECT *, coalesce(arg_max(choice // 2, step) FILTER (choice IN (0, 2))
                       OVER (PARTITION BY run_id ORDER BY step), 1) AS held
    FROM trading_ledger
), changes AS (
    SELECT *, held - lag(held, 1, 1) OVER (PARTITION BY run_id ORDER BY step) AS change FROM holdings
)
SELECT run_id, count(*) AS ledger_rows, count(*) FILTER (traded != 0) AS trades, 0.05::DOUBLE * trades AS fees,
       arg_max(wealth, step) AS final_wealth,
       round(100 + sum(CASE change WHEN 1 THEN -price WHEN -1 THEN next_price ELSE 0 END), 6) AS simple_cash,
       arg_max(held, step) AS simple_shares
FROM changes GROUP BY run_id
