-- One row per panel row and categorical feature.
-- uses: holdout_split
SELECT station, date, is_holdout, number_of_passage, unnest(range(7)) AS feature_no,
       unnest(['day_of_week', 'month', 'year', 'transfer_type', 'transaction_type_desc',
               'product_kind', 'station']) AS feature,
       unnest([(isodow(date) - 1)::VARCHAR, month(date)::VARCHAR, year(date)::VARCHAR,
               transfer_type, transaction_type_desc, product_kind, station]) AS level
FROM holdout_split
