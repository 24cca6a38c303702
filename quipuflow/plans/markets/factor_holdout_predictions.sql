-- uses: usable_days, least_squares_fits
SELECT d.firm_id, trade_date, day_no, is_test, ri, one.alpha + one.on_mkt * mkt AS predicted_1f,
       three.alpha + three.on_mkt * mkt + three.on_smb * smb + three.on_hml * hml AS predicted_3f
FROM usable_days d
JOIN least_squares_fits one ON one.firm_id = d.firm_id AND one.sample_kind = 'training' AND one.k = 2
JOIN least_squares_fits three ON three.firm_id = d.firm_id AND three.sample_kind = 'training' AND three.k = 4
