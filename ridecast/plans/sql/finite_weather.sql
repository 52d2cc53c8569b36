SELECT datetime AS date,
       CASE WHEN isfinite(precip) THEN precip END AS precip,
       CASE WHEN isfinite(wind_spd) THEN wind_spd END AS wind_spd,
       CASE WHEN isfinite("temp") THEN "temp" END AS temperature,
       CASE WHEN isfinite(rh) THEN rh END AS relative_humidity,
       CASE WHEN isfinite(clouds) THEN clouds END AS clouds,
       CASE WHEN isfinite(snow) THEN snow END AS snow
FROM weather
