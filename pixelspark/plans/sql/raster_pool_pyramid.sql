WITH entries AS (SELECT run, y, x, unnest(range(32)) AS channel, unnest(channels) AS value FROM $raster),
maxima AS (
    SELECT run, level, y >> level AS block_y, x >> level AS block_x, channel, max(value) AS value
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS level FROM entries)
    GROUP BY ALL
    HAVING count(*) = 4 ** level
)
SELECT run, level, block_y AS y, block_x AS x, list(value ORDER BY channel) AS channels FROM maxima GROUP BY ALL
