(
    SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY epoch) AS step
    FROM (SELECT DISTINCT trial_id, epoch, val_loss FROM epoch_log WHERE val_loss IS NOT NULL)
)
