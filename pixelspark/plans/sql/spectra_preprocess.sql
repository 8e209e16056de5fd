WITH entries AS (SELECT * FROM $entries WHERE run IS NOT NULL AND $is_included)
SELECT pixel_id, run, list(ln(1 + value / scale) ORDER BY channel) AS features
FROM entries JOIN (SELECT run, channel, $spread AS scale FROM entries GROUP BY run, channel) USING (run, channel)
WHERE isfinite(value) AND value / scale > -1
GROUP BY pixel_id, run
HAVING count(*) = 160
