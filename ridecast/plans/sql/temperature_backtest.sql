-- uses: holdout_split, described_dates
WITH filled AS (
  SELECT station, date, is_holdout, number_of_passage AS y, temperature,
         coalesce(temperature,
                  avg(temperature) FILTER (NOT is_holdout) OVER (PARTITION BY station)) AS x
  FROM holdout_split JOIN described_dates USING (date)
), lines AS (
  SELECT station, count(DISTINCT temperature) > 1 AS sloped, avg(y) AS mean,
         regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
  FROM filled
  WHERE NOT is_holdout
  GROUP BY station
)
SELECT station, date,
       round_even(round(greatest(sum(if(sloped, intercept + slope * x, mean)), 0), 6), 0)::BIGINT
         AS forecast,
       sum(y)::BIGINT AS actual
FROM filled JOIN lines USING (station)
WHERE is_holdout
GROUP BY station, date
