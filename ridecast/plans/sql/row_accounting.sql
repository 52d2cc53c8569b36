-- uses: holdout_split, station_names
WITH sides AS (
  SELECT DISTINCT station, date AS transition_date, is_holdout,
         bool_and(is_holdout) OVER (PARTITION BY station) AS is_short
  FROM holdout_split
)
SELECT CASE WHEN transition_date IS NULL OR transfer_type IS NULL OR transaction_type_desc IS NULL
                 OR product_kind IS NULL OR station_poi_desc_cd IS NULL THEN 'null_key'
            WHEN product_kind NOT IN ('INDIRIMLI1', 'INDIRIMLI2', 'TAM', 'UCRETSIZ')
                 THEN 'other_product'
            WHEN is_holdout IS NULL THEN 'low_date'
            WHEN is_short THEN 'short_station'
            WHEN is_holdout THEN 'holdout'
            ELSE 'training' END AS outcome,
       count(*) AS row_count, coalesce(sum(number_of_passage), 0)::BIGINT AS passages
FROM transport
LEFT JOIN station_names USING (station_poi_desc_cd)
LEFT JOIN sides USING (station, transition_date)
GROUP BY ALL
