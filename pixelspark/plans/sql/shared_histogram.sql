WITH series AS (
    SELECT unnest(['Data', 'Predictions']) AS series, unnest([density_cd8, predicted]) AS v
    FROM scored_pixels
    WHERE NOT defects AND lesion AND isfinite(density_cd8) AND isfinite(predicted)
),
ends AS (SELECT min(v) AS lo, max(v) AS hi FROM series),
binned AS (SELECT series, v, if(hi = lo, 0, least(98, floor((v - lo) / (hi - lo) * 99)))::INT AS bin FROM series, ends)
SELECT series, bin, lo + bin * (hi - lo) / 99 AS left_edge, lo + (bin + 1) * (hi - lo) / 99 AS right_edge, count(v) AS n
FROM (SELECT series, unnest(range(99))::INT AS bin FROM (SELECT DISTINCT series FROM series))
LEFT JOIN binned USING (series, bin), ends
GROUP BY ALL
