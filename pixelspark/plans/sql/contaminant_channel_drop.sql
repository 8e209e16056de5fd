SELECT
    pixel_id,
    CASE WHEN intensities IS NOT NULL THEN [if(isnan(intensities[c + 1]), NULL, intensities[c + 1]) FOR c IN kept] END AS intensities
FROM spectra, (SELECT list(channel ORDER BY channel) AS kept FROM peak_masses ANTI JOIN $contaminated USING (channel))
