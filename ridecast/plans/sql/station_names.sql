-- The station behind each entrance label. Words are deleted twice, since neighbours share a space.
WITH labels AS (
  SELECT DISTINCT station_poi_desc_cd,
         '(^|[^\pL\pN_])(?:GUNEY|KUZEY|BATI|DOGU|STAD GIRISI)([^\pL\pN_]|$)' AS word,
         '[\pZ\t-\r\x85]+' AS space
  FROM (SELECT station_poi_desc_cd FROM transport
        UNION SELECT station_poi_desc_cd FROM transport_hourly)
)
SELECT station_poi_desc_cd,
       station_poi_desc_cd
         .regexp_replace(word, '\1\2', 'g')
         .regexp_replace(word, '\1\2', 'g')
         .regexp_replace('^' || space || '|' || space || '$', '', 'g')
         .regexp_replace('\p{Nd}+$', '')
         .regexp_replace(space || '$', '') AS station
FROM labels
