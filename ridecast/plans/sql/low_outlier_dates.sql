-- uses: network_totals, iqr_fences
SELECT date,
       string_agg(product_kind, ',' ORDER BY product_kind)
         FILTER (passages < lower_fence) AS low_products,
       sum(passages)::BIGINT AS passages
FROM network_totals JOIN iqr_fences USING (product_kind)
GROUP BY date
HAVING low_products IS NOT NULL
