SELECT run, canvas_y, canvas_x, pixel_id, density_cd8 FROM $padded WHERE fits AND is_latest
