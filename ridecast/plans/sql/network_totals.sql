-- uses: daily_passages
SELECT date, product_kind, sum(number_of_passage)::BIGINT AS passages
FROM daily_passages
GROUP BY ALL
