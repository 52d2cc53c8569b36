-- uses: network_totals
SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence
FROM (
  SELECT product_kind, count(*) AS dates,
         quantile_cont(passages, 0.25) AS q1, quantile_cont(passages, 0.75) AS q3
  FROM network_totals
  GROUP BY product_kind
)
