-- uses: least_squares_fits
SELECT model_name, ['const', 'mkt', 'smb', 'hml'][i] AS term, [alpha, on_mkt, on_smb, on_hml][i] AS estimate,
       sqrt(sse / (n - k) * leverages[i] / n) AS std_error, estimate / std_error AS t_stat,
       n AS observations, 1 - sse / sst AS r_squared
FROM (SELECT *, unnest(generate_series(1, k)) AS i FROM least_squares_fits
      WHERE sample_kind = 'pooled' AND n >= 8 AND sse >= 1e-10 * sst)
