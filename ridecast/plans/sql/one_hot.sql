-- uses: row_levels
SELECT station, feature, level,
       row_number() OVER (PARTITION BY station
                          ORDER BY feature_no, CASE WHEN feature_no < 3 THEN level::INT END, level
                         )::INT - 1 AS position,
       count(*) AS train_rows
FROM row_levels
WHERE NOT is_holdout
GROUP BY station, feature_no, feature, level
