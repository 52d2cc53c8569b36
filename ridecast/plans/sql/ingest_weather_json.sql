-- A JSON string keeps its quotes as text, so only JSON numbers cast to DOUBLE.
-- uses: response_entries
WITH numbered AS (
  SELECT response_id, generate_subscripts(entries, 1)::INT AS entry_no, station,
         unnest(entries) AS entry
  FROM response_entries
), typed AS (
  SELECT response_id, entry_no, station, TRY_CAST(entry ->> '$.datetime' AS DATE) AS datetime,
         [CASE WHEN isfinite(x) THEN x END FOR x IN
           [TRY_CAST(json_extract(entry, '$.' || name)::VARCHAR AS DOUBLE)
            FOR name IN ['precip', 'wind_spd', 'temp', 'rh', 'clouds', 'snow']]] AS measures
  FROM numbered
  WHERE regexp_full_match(entry ->> '$.datetime', '\d{4}-\d\d-\d\d')
)
SELECT response_id, entry_no, station, datetime, measures[1] AS precip, measures[2] AS wind_spd,
       measures[3] AS "temp", measures[4] AS rh, measures[5] AS clouds, measures[6] AS snow
FROM typed
WHERE datetime IS NOT NULL
