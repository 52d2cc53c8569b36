-- uses: feature_table, weather_upsert
SELECT f.* REPLACE (w.precip AS precip, w.wind_spd AS wind_spd, w."temp" AS temperature,
                    w.rh AS relative_humidity, w.clouds AS clouds, w.snow AS snow)
FROM feature_table f LEFT JOIN weather_upsert w ON w.station = f.station AND w.datetime = f.date
