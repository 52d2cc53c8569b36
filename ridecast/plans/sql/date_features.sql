-- uses: described_dates
SELECT * FROM described_dates
WHERE date IN (SELECT transition_date FROM transport UNION SELECT datetime FROM weather)
