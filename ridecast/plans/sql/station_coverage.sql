-- uses: passenger_rows, low_outlier_dates
WITH days AS (
  SELECT *, date - lag(date) OVER (PARTITION BY station ORDER BY date) - 1 AS gap,
         date NOT IN (SELECT date FROM low_outlier_dates) AS usable
  FROM (SELECT DISTINCT station, date FROM passenger_rows)
), entrances AS (
  SELECT station, count(DISTINCT station_poi_desc_cd) AS labels FROM passenger_rows GROUP BY ALL
)
SELECT station, min(date) AS first_date, max(date) AS last_date, count(*) AS observed_dates,
       count(*) FILTER (usable) AS usable_dates, coalesce(max(gap), 0)::INT AS longest_gap,
       labels, count(*) FILTER (usable) > 90 AS can_backtest
FROM days JOIN entrances USING (station)
GROUP BY station, labels
