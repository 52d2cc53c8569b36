-- uses: daily_passages, low_outlier_dates
WITH totals AS (
  SELECT station, product_kind, date, sum(number_of_passage)::BIGINT AS passages
  FROM daily_passages
  GROUP BY ALL
), quartiles AS (
  SELECT station, product_kind,
         quantile_cont(passages, 0.25) AS q1, quantile_cont(passages, 0.75) AS q3
  FROM totals
  GROUP BY ALL
)
SELECT totals.*, q1 - 1.5 * (q3 - q1) AS lower_fence,
       date IN (SELECT date FROM low_outlier_dates) AS network_low
FROM totals JOIN quartiles USING (station, product_kind)
WHERE passages < q1 - 1.5 * (q3 - q1)
