-- uses: feature_table
SELECT run_id, feature_table.*
FROM feature_table
JOIN (SELECT DISTINCT run_id, unnest(stations) AS station FROM model_settings) USING (station)
