-- uses: network_totals, iqr_fences
WITH totals AS (
  SELECT *, dense_rank() OVER (ORDER BY date DESC) <= 90 AS is_recent FROM network_totals
), earlier AS (
  SELECT product_kind,
         2.5 * quantile_cont(passages, 0.25) - 1.5 * quantile_cont(passages, 0.75) AS fence
  FROM totals
  WHERE NOT is_recent
  GROUP BY product_kind
)
SELECT date, product_kind, passages, is_recent,
       passages < lower_fence AS low_usual, coalesce(passages < fence, false) AS low_training
FROM totals JOIN iqr_fences USING (product_kind) LEFT JOIN earlier USING (product_kind)
WHERE passages < lower_fence OR passages < fence
