(
    SELECT
        *,
        (y + floor((1023 - max(y) OVER (PARTITION BY run)) / 2))::INT AS canvas_y,
        (x + floor((1023 - max(x) OVER (PARTITION BY run)) / 2))::INT AS canvas_x,
        canvas_y BETWEEN 0 AND 1023 AND canvas_x BETWEEN 0 AND 1023 AS fits,
        pixel_id = max(pixel_id) OVER (PARTITION BY run, y, x) AS is_latest
    FROM $placed
)
