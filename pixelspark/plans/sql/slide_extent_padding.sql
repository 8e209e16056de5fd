SELECT
    run,
    max(y) + 1 AS height,
    max(x) + 1 AS width,
    count(*) AS n_pixels,
    count(DISTINCT (y, x)) AS n_cells,
    floor((1024 - height) / 2)::INT AS pad_top,
    1024 - height - pad_top AS pad_bottom,
    floor((1024 - width) / 2)::INT AS pad_left,
    1024 - width - pad_left AS pad_right
FROM $placed
GROUP BY run
