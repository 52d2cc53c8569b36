-- uses: drop_outlier_dates
SELECT *, dense_rank() OVER (PARTITION BY station ORDER BY date DESC) <= 90 AS is_holdout
FROM drop_outlier_dates
