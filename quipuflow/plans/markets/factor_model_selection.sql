-- uses: factor_holdout_predictions
SELECT firm_id, min(day_no) - 1 AS train_days, count(*) AS test_days,
       avg((ri - predicted_1f) ** 2) AS mse_1f, avg(abs(ri - predicted_1f)) AS mae_1f,
       avg((ri - predicted_3f) ** 2) AS mse_3f, avg(abs(ri - predicted_3f)) AS mae_3f,
       if(mse_1f <= mse_3f, '1F', '3F') AS best_model, min(trade_date) AS forecast_date,
       100 * if(mse_1f <= mse_3f, arg_min(predicted_1f, day_no), arg_min(predicted_3f, day_no)) AS forecast_pct
FROM factor_holdout_predictions WHERE is_test GROUP BY firm_id
