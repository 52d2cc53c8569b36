SELECT date, translate(replace(lower(home), chr(775), ''), 'ışğçüö', 'isgcuo') AS team
FROM football
WHERE home IS NOT NULL
