SELECT transition_date AS date, (received_at::DATE - transition_date)::INT AS days_late,
       count(*) AS records, count(*) FILTER (received_at > first_received) AS corrected,
       sum(count(*)) OVER (PARTITION BY date ORDER BY days_late)
         / sum(count(*)) OVER (PARTITION BY date) AS settled_share
FROM (
  SELECT *, min(received_at) OVER (PARTITION BY record_id) AS first_received
  FROM transport_hourly
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) = 1
)
WHERE transition_date IS NOT NULL
GROUP BY date, days_late
