-- uses: daily_passages, weather_upsert
WITH missing AS (
  SELECT station, date FROM daily_passages EXCEPT SELECT station, datetime FROM weather_upsert
), runs AS (
  SELECT *, date - row_number() OVER (PARTITION BY station ORDER BY date)::INT AS run FROM missing
), stretches AS (
  SELECT *, (date - min(date) OVER (PARTITION BY station, run)) // 211 AS stretch FROM runs
)
SELECT station, min(date) AS window_start, max(date) AS window_end, count(*)::INT AS days
FROM stretches
GROUP BY station, run, stretch
