WITH windows AS (
    SELECT firm_id, min(trade_date) OVER ten AS start_date, trade_date AS end_date, list(close_price) OVER ten AS prices
    FROM (SELECT DISTINCT * FROM asset_returns WHERE isfinite(close_price))
    WINDOW ten AS (PARTITION BY firm_id ORDER BY trade_date ROWS 9 PRECEDING)
)
SELECT *, [coalesce(10 * (price - list_min(prices)) / nullif(list_max(prices) - list_min(prices), 0), 5)
           FOR price IN prices] AS scaled_prices
FROM windows WHERE len(prices) = 10
