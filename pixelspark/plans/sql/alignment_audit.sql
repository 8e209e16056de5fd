SELECT
    pixel_id,
    p.pixel_id IS NOT NULL AS in_pixels,
    s.pixel_id IS NOT NULL AS in_spectra,
    f.pixel_id IS NOT NULL AS in_features,
    in_pixels AND in_spectra AND p.run IS DISTINCT FROM s.run AS run_differs
FROM pixels p FULL JOIN spectra s USING (pixel_id) FULL JOIN learned_features f USING (pixel_id)
WHERE run_differs OR NOT (in_pixels AND in_spectra AND in_features)
