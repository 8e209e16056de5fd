SELECT pixel_id, run, list_transform(intensities, lambda v, i: if(isnan(v), NULL, v) / scales[i]) AS scaled
FROM spectra JOIN saved_scalers USING (run)
