(
    SELECT pixel_id, run, unnest(range(160))::INT AS channel, unnest(intensities) AS value
    FROM spectra
)
