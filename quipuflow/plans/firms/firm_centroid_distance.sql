WITH rated AS (
    SELECT *, round_even(avg(liquidity) OVER (), 2) AS mean_liquidity,
           round_even(avg(leverage) OVER (), 2) AS mean_leverage, round_even(avg(roe) OVER (), 4) AS mean_roe
    FROM firms WHERE isfinite(liquidity) AND isfinite(leverage) AND isfinite(roe)
)
SELECT firm_id::VARCHAR AS firm, liquidity, leverage, roe,
       sqrt((liquidity - mean_liquidity) ** 2 + (leverage - mean_leverage) ** 2 + (roe - mean_roe) ** 2) AS distance
FROM rated
UNION ALL
SELECT DISTINCT 'Centroide', mean_liquidity, mean_leverage, mean_roe, 0 FROM rated
