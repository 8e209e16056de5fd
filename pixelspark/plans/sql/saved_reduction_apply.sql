WITH scalers AS (SELECT run, unnest(range(160)) AS channel, unnest(scales) AS scale FROM saved_scalers)
SELECT * FROM $reduced
