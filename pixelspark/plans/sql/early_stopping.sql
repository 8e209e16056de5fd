WITH RECURSIVE losses AS (SELECT trial_id, epoch, step, if(isnan(val_loss), NULL, val_loss) AS loss FROM $logged_losses),
walk AS (
    SELECT trial_id, step, epoch, loss, 0 AS stalls, 'inf'::DOUBLE AS best, NULL::INT AS best_epoch
    FROM losses WHERE step = 1
    UNION ALL
    SELECT
        trial_id,
        next.step,
        next.epoch,
        next.loss,
        CASE
            WHEN next.loss < best - 1e-8 THEN 0
            WHEN walk.loss - next.loss < 1e-8 THEN stalls + 1
            ELSE stalls
        END,
        CASE WHEN next.loss < best - 1e-8 THEN next.loss ELSE best END,
        CASE WHEN next.loss < best - 1e-8 THEN next.epoch ELSE best_epoch END
    FROM walk JOIN losses next USING (trial_id)
    WHERE next.step = walk.step + 1 AND stalls < 30
)
SELECT
    trial_id,
    coalesce(step, 0)::INT AS epochs_run,
    CASE WHEN stalls >= 30 THEN epoch END AS stop_epoch,
    best_epoch,
    CASE WHEN best_epoch IS NOT NULL THEN best END AS best_val_loss
FROM (SELECT DISTINCT trial_id FROM epoch_log)
LEFT JOIN (SELECT DISTINCT ON (trial_id) * FROM walk ORDER BY step DESC) USING (trial_id)
