-- uses: station_names
SELECT station_poi_desc_cd, station, count(*) AS row_count,
       coalesce(sum(number_of_passage), 0)::BIGINT AS passages
FROM transport JOIN station_names USING (station_poi_desc_cd)
GROUP BY ALL
