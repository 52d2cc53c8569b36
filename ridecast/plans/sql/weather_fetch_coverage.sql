-- uses: ingest_weather_json, response_entries
SELECT *, days_requested - days_received AS days_missing
FROM (
  SELECT range_id,
         CASE WHEN start_date <= end_date THEN end_date - start_date + 1 ELSE 0 END
           AS days_requested,
         count(DISTINCT response_id) AS responses,
         count(DISTINCT response_id) FILTER (entries IS NULL) AS failed_responses,
         count(DISTINCT datetime) FILTER (datetime BETWEEN start_date AND end_date) AS days_received
  FROM weather_ranges
  LEFT JOIN response_entries USING (range_id)
  LEFT JOIN ingest_weather_json USING (response_id)
  GROUP BY ALL
)
