(
    SELECT *
    FROM (SELECT DISTINCT batch, y FROM shown)
    JOIN (SELECT DISTINCT batch, x FROM shown) USING (batch)
    LEFT JOIN (SELECT DISTINCT ON (batch, y, x) * FROM shown ORDER BY pixel_id DESC) USING (batch, y, x)
)
