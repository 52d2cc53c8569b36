SELECT range_id, (skipped // 211 + 1)::INT AS window_no,
       start_date + skipped::INT AS window_start,
       least(start_date + skipped::INT + 210, end_date) AS window_end
FROM (SELECT *, unnest(generate_series(0, end_date - start_date, 211)) AS skipped
      FROM weather_ranges)
