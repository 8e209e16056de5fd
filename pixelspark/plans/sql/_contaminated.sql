(
    SELECT channel::INT AS channel, mass, first(mz ORDER BY abs(mass - mz), mz) AS nearest_mz
    FROM (SELECT channel, TRY_CAST(trim(mass_text) AS DOUBLE) AS mass FROM peak_masses)
    JOIN contaminants ON abs(mass - mz) < 0.2
    GROUP BY channel, mass
)
