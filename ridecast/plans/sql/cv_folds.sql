-- uses: holdout_split
SELECT station, date, transfer_type, transaction_type_desc, product_kind,
       ntile(3) OVER (PARTITION BY station
                      ORDER BY date, transfer_type, transaction_type_desc, product_kind)::INT AS fold
FROM holdout_split
WHERE NOT is_holdout
