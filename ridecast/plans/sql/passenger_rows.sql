-- uses: station_names
SELECT transition_date AS date, transfer_type, transaction_type_desc, product_kind, station,
       station_poi_desc_cd, number_of_passage
FROM transport JOIN station_names USING (station_poi_desc_cd)
WHERE transition_date IS NOT NULL AND transfer_type IS NOT NULL
  AND transaction_type_desc IS NOT NULL
  AND product_kind IN ('INDIRIMLI1', 'INDIRIMLI2', 'TAM', 'UCRETSIZ')
