WITH sums AS (
    SELECT run, channel, coalesce(sum(value) FILTER (isfinite(value)), 0) AS intensity_sum
    FROM $entries WHERE run IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, intensity_sum / nullif(sum(intensity_sum) OVER (PARTITION BY run), 0) AS signal_share FROM sums)
SELECT run, channel, mass, nearest_mz, intensity_sum, signal_share FROM shares JOIN $contaminated USING (channel)
