-- uses: home_matches
WITH team_dates AS (
  SELECT unnest((SELECT list(DISTINCT transition_date) FROM transport)) AS date, team
  FROM (SELECT DISTINCT team FROM home_matches)
)
SELECT date, team,
       EXISTS (FROM home_matches m WHERE m.date = t.date AND m.team = t.team)::INT AS is_home
FROM team_dates t
WHERE date IS NOT NULL
