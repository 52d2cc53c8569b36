-- Each response once, with the elements of its data array; null if it is unusable.
SELECT response_id, range_id, station, fetched_at,
       CASE WHEN json_type(document, '$.data') = 'ARRAY'
            THEN json_extract(document, '$.data[*]') END AS entries
FROM (SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS document
      FROM weather_responses)
