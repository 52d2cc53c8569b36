-- uses: network_totals
SELECT date,
       max(passages) FILTER (product_kind = 'INDIRIMLI1') AS indirimli1,
       max(passages) FILTER (product_kind = 'INDIRIMLI2') AS indirimli2,
       max(passages) FILTER (product_kind = 'TAM') AS tam,
       max(passages) FILTER (product_kind = 'UCRETSIZ') AS ucretsiz
FROM network_totals
GROUP BY date
