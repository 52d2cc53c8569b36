-- The features of every date that occurs in the ridership, the hourly feed or the weather.
-- uses: finite_weather, home_matches
WITH dates AS (
  SELECT transition_date AS day FROM transport
  UNION SELECT transition_date FROM transport_hourly
  UNION SELECT date FROM finite_weather
), agreed AS (
  SELECT * FROM (SELECT DISTINCT * FROM finite_weather)
  QUALIFY count(*) OVER (PARTITION BY date) = 1
)
SELECT day AS date, agreed.* EXCLUDE (date),
       EXISTS (FROM holidays h WHERE h.date = day)::INT AS is_bank_holiday,
       EXISTS (FROM home_matches m WHERE m.date = day AND team = 'fenerbahce')::INT AS fenerbahce,
       EXISTS (FROM home_matches m WHERE m.date = day AND team = 'besiktas')::INT AS besiktas,
       EXISTS (FROM home_matches m WHERE m.date = day AND team = 'galatasaray')::INT AS galatasaray,
       EXISTS (FROM school WHERE day BETWEEN start_date AND end_date)::INT AS schools_open,
       EXISTS (FROM ramadan r WHERE r.date = day)::INT AS is_ramadan,
       (isodow(day) - 1)::INT AS day_of_week, month(day)::INT AS month, year(day)::INT AS year
FROM dates LEFT JOIN agreed ON agreed.date = day
WHERE day IS NOT NULL
