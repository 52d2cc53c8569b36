-- uses: passenger_rows
SELECT date, transfer_type, transaction_type_desc, product_kind, station,
       coalesce(sum(number_of_passage), 0)::BIGINT AS number_of_passage
FROM passenger_rows
GROUP BY ALL
