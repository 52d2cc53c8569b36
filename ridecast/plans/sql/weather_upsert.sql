-- uses: ingest_weather_json, response_entries
SELECT e.station, datetime, response_id, precip, wind_spd, "temp", rh, clouds, snow
FROM ingest_weather_json e JOIN response_entries USING (response_id)
WHERE e.station IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.station, datetime
                           ORDER BY fetched_at DESC, response_id DESC, entry_no DESC) = 1
