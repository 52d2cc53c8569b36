-- uses: station_days
WITH measures AS (
  SELECT station, passages,
         unnest(['precip', 'wind_spd', 'temperature', 'relative_humidity', 'clouds',
                 'snow']) AS measure,
         unnest([precip, wind_spd, temperature, relative_humidity, clouds, snow]) AS x
  FROM station_days
)
SELECT station, measure, count(x) AS dates,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(passages, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT passages) FILTER (x IS NOT NULL) > 1
            THEN corr(passages, x) END AS correlation
FROM measures
GROUP BY station, measure
