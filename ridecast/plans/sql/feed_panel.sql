-- uses: hourly_to_daily, station_names
SELECT transition_date AS date, transfer_type, transaction_type_desc, product_kind, station,
       sum(number_of_passage)::BIGINT AS number_of_passage
FROM hourly_to_daily JOIN station_names USING (station_poi_desc_cd)
WHERE product_kind IN ('INDIRIMLI1', 'INDIRIMLI2', 'TAM', 'UCRETSIZ')
GROUP BY ALL
