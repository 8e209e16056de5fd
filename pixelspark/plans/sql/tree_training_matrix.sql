WITH kept AS (
    SELECT pixel_id, density_cd8, intensities IS NOT NULL AS has_list
    FROM pixels JOIN (SELECT pixel_id, intensities FROM spectra) USING (pixel_id)
    WHERE $is_included
),
entries AS (SELECT * FROM $entries JOIN kept USING (pixel_id) ANTI JOIN $contaminated USING (channel))
SELECT
    pixel_id,
    CASE WHEN has_list THEN list(CASE WHEN isfinite(value) THEN value / scale END ORDER BY channel) END AS features,
    CASE WHEN isfinite(density_cd8) AND density_cd8 >= 0 THEN sqrt(density_cd8) END AS target
FROM entries JOIN (SELECT channel, $spread AS scale FROM entries GROUP BY channel) USING (channel)
GROUP BY pixel_id, has_list, density_cd8
