SELECT transition_date, transfer_type, transaction_type_desc, product_kind, station_poi_desc_cd,
       coalesce(sum(number_of_passage), 0)::BIGINT AS number_of_passage, count(*) AS records
FROM (
  SELECT * FROM transport_hourly
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1
)
WHERE transition_date IS NOT NULL AND transfer_type IS NOT NULL
  AND transaction_type_desc IS NOT NULL AND product_kind IS NOT NULL
  AND station_poi_desc_cd IS NOT NULL
GROUP BY ALL
