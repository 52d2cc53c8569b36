-- uses: station_days
WITH flags AS (
  SELECT station, passages,
         unnest(['is_bank_holiday', 'fenerbahce', 'besiktas', 'galatasaray', 'schools_open',
                 'is_ramadan']) AS flag,
         unnest([is_bank_holiday, fenerbahce, besiktas, galatasaray, schools_open,
                 is_ramadan]) = 1 AS flagged
  FROM station_days
)
SELECT station, flag,
       count(*) FILTER (flagged) AS flagged_dates, count(*) FILTER (NOT flagged) AS other_dates,
       avg(passages) FILTER (flagged) AS flagged_mean,
       avg(passages) FILTER (NOT flagged) AS other_mean,
       flagged_mean / nullif(other_mean, 0) AS ratio
FROM flags
GROUP BY station, flag
