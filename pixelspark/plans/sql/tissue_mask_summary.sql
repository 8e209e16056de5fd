WITH masks AS (
    SELECT
        *,
        coalesce(NOT defects AND lesion, false) AS by_flag,
        coalesce(density_defects < 0.1 AND if(isnan(density_lesion), NULL, density_lesion) > 0.5, false) AS by_share
    FROM pixels
    WHERE run IS NOT NULL
)
SELECT
    run,
    count(*) AS n_pixels,
    count(*) FILTER (NOT defects) AS flag_clean,
    count(*) FILTER (by_flag) AS flag_lesion,
    count(*) FILTER (density_defects < 0.1) AS share_clean,
    count(*) FILTER (by_share) AS share_lesion,
    count(*) FILTER (by_flag != by_share) AS n_disagree,
    avg(density_cd8) FILTER (by_flag AND isfinite(density_cd8)) AS lesion_density
FROM masks
GROUP BY run
