SELECT run, unnest(range(160))::INT AS channel, unnest(scales) AS scale, 'saved' AS origin FROM saved_scalers
UNION ALL
SELECT run, channel, $spread, 'fitted'
FROM $entries
WHERE run IS NOT NULL AND $is_included AND run NOT IN (SELECT run FROM saved_scalers)
GROUP BY run, channel
