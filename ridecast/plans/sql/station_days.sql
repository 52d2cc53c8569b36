-- uses: drop_outlier_dates, described_dates
SELECT *
FROM (SELECT station, date, sum(number_of_passage)::DOUBLE AS passages
      FROM drop_outlier_dates
      GROUP BY ALL)
JOIN described_dates USING (date)
