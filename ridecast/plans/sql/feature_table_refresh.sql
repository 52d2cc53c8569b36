-- uses: panel_upsert, described_dates
WITH totals AS (
  SELECT date, product_kind, sum(number_of_passage)::BIGINT AS passages
  FROM panel_upsert
  GROUP BY ALL
), low AS (
  SELECT date FROM totals
  WINDOW product AS (PARTITION BY product_kind)
  QUALIFY passages < 2.5 * quantile_cont(passages, 0.25) OVER product
                   - 1.5 * quantile_cont(passages, 0.75) OVER product
)
SELECT * EXCLUDE (previous_passages, outcome)
FROM panel_upsert JOIN described_dates USING (date)
WHERE date NOT IN (SELECT date FROM low)
