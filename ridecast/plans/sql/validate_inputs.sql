-- uses: finite_weather
SELECT 'transport_null_key' AS check_name, count(*) AS total_rows,
       count(*) FILTER (transition_date IS NULL OR transfer_type IS NULL
                        OR transaction_type_desc IS NULL OR product_kind IS NULL
                        OR station_poi_desc_cd IS NULL) AS failing_rows
FROM transport
UNION ALL
SELECT 'transport_null_count', count(*), count(*) FILTER (number_of_passage IS NULL) FROM transport
UNION ALL
SELECT 'transport_negative_count', count(*), count(*) FILTER (number_of_passage < 0) FROM transport
UNION ALL
SELECT 'transport_other_product', count(*),
       count(*) FILTER (product_kind NOT IN ('INDIRIMLI1', 'INDIRIMLI2', 'TAM', 'UCRETSIZ'))
FROM transport
UNION ALL
SELECT 'weather_null_date', count(*), count(*) FILTER (date IS NULL) FROM finite_weather
UNION ALL
SELECT 'weather_missing_value', count(*),
       count(*) FILTER (precip + wind_spd + temperature + relative_humidity + clouds + snow IS NULL)
FROM finite_weather
UNION ALL
SELECT 'weather_conflict', count(*),
       count(*) FILTER (date IN (SELECT date FROM (SELECT DISTINCT * FROM finite_weather)
                                 GROUP BY date HAVING count(*) > 1))
FROM finite_weather
UNION ALL
SELECT 'holidays_null_date', count(*), count(*) FILTER (date IS NULL) FROM holidays
UNION ALL
SELECT 'holidays_repeat', count(*), count(date) - count(DISTINCT date) FROM holidays
UNION ALL
SELECT 'ramadan_null_date', count(*), count(*) FILTER (date IS NULL) FROM ramadan
UNION ALL
SELECT 'football_incomplete', count(*), count(*) FILTER (date IS NULL OR home IS NULL) FROM football
UNION ALL
SELECT 'school_bad_term', count(*),
       count(*) FILTER (start_date IS NULL OR end_date IS NULL OR start_date > end_date)
FROM school
