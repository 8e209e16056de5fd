SELECT pixel_id, channel::INT AS channel, TRY_CAST(trim(mass_text) AS DOUBLE) AS mass, value AS intensity
FROM $entries JOIN peak_masses USING (channel)
WHERE isfinite(value) AND value != 0
