-- uses: row_levels, one_hot
SELECT station, feature, level, count(*) AS holdout_rows,
       sum(number_of_passage)::BIGINT AS passages, min(date) AS first_date
FROM row_levels ANTI JOIN one_hot USING (station, feature, level)
WHERE station IN (SELECT station FROM one_hot)
GROUP BY ALL
