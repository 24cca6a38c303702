-- uses: trading_ledger
WITH latest AS (
    SELECT run_id, max(step) AS last_step, arg_max(price, step) AS last_price
    FROM decision_log WHERE kind = 'trade' AND isfinite(price) GROUP BY run_id
)
SELECT run_id, last_step, last_price, count(*) FILTER (traded != 0) AS trades,
       coalesce(arg_max(shares, step), 0) AS shares, coalesce(arg_max(cash, step), 100) AS cash,
       coalesce(arg_max(wealth, step), 100) AS wealth
FROM latest LEFT JOIN trading_ledger USING (run_id) GROUP BY ALL
