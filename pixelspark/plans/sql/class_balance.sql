SELECT
    count(*) AS n,
    count(*) FILTER (density > 0.01) AS n_high,
    (n - n_high) / nullif(n, 0) AS alpha,
    count(*) FILTER (density < 0.03) AS n_below,
    count(*) FILTER (density > 0.03) AS n_above,
    n_below / nullif(n_above, 0) AS imbalance_ratio
FROM (SELECT if(isnan(density_cd8), NULL, density_cd8) AS density FROM pixels WHERE $is_included)
