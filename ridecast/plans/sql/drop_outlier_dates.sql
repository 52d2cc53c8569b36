-- uses: daily_passages, low_outlier_dates
SELECT * FROM daily_passages ANTI JOIN low_outlier_dates USING (date)
