-- uses: holdout_split, described_dates
WITH day_values AS (
  UNPIVOT (
    SELECT DISTINCT station, is_holdout, described_dates.* EXCLUDE (day_of_week, month, year)
    FROM holdout_split JOIN described_dates USING (date)
  ) ON COLUMNS(* EXCLUDE (station, is_holdout, date)) INTO NAME feature VALUE value
), training AS (
  SELECT station, feature, avg(value) AS train_mean, stddev_pop(value) AS deviation,
         min(value) AS lowest, max(value) AS highest
  FROM day_values WHERE NOT is_holdout GROUP BY ALL
)
SELECT station, feature, train_mean, avg(value) AS holdout_mean,
       CASE WHEN lowest < highest THEN (holdout_mean - train_mean) / deviation END AS shift,
       count(*) FILTER (value < lowest OR value > highest) AS dates_outside
FROM training LEFT JOIN (FROM day_values WHERE is_holdout) USING (station, feature)
GROUP BY station, feature, train_mean, deviation, lowest, highest
