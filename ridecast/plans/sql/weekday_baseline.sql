-- uses: holdout_split
WITH scored AS (
  SELECT station, number_of_passage AS y,
         avg(number_of_passage) FILTER (NOT is_holdout) OVER (
           PARTITION BY station, isodow(date), transfer_type, transaction_type_desc, product_kind
         ) AS own_mean,
         avg(number_of_passage) FILTER (NOT is_holdout) OVER (PARTITION BY station) AS station_mean
  FROM holdout_split
  QUALIFY is_holdout AND station_mean IS NOT NULL
)
SELECT station, count(*) AS holdout_rows, count(*) FILTER (own_mean IS NULL) AS fallback_rows,
       avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN min(y) = max(y) THEN (avg(miss * miss) < 1e-12)::DOUBLE
            ELSE 1 - avg(miss * miss) / var_pop(y) END AS r2
FROM (SELECT *, y - coalesce(own_mean, station_mean) AS miss FROM scored)
GROUP BY station
