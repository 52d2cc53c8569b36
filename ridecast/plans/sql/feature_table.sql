-- uses: drop_outlier_dates, described_dates
SELECT * FROM drop_outlier_dates JOIN described_dates USING (date)
