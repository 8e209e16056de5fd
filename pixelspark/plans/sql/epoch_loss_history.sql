WITH epochs AS (
    SELECT DISTINCT trial_id, epoch, val_loss, [b FOR b IN batches IF b.n_rows > 0 AND isfinite(b.loss)] AS usable
    FROM epoch_log
)
SELECT
    trial_id,
    epoch,
    coalesce(list_sum([b.n_rows FOR b IN usable]), 0)::BIGINT AS n_rows,
    list_sum([b.n_rows * b.loss FOR b IN usable]) / list_sum([b.n_rows FOR b IN usable]) AS train_loss,
    if(isnan(val_loss), NULL, val_loss) AS val_loss
FROM epochs
