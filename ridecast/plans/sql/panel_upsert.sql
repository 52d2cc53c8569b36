-- uses: daily_passages, feed_panel
SELECT date, transfer_type, transaction_type_desc, product_kind, station,
       coalesce(b.number_of_passage, a.number_of_passage) AS number_of_passage,
       a.number_of_passage AS previous_passages,
       CASE WHEN a.number_of_passage IS NULL THEN 'inserted'
            WHEN a.number_of_passage <> b.number_of_passage THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM daily_passages a
FULL JOIN feed_panel b USING (date, transfer_type, transaction_type_desc, product_kind, station)
