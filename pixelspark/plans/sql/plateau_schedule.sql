WITH RECURSIVE losses AS $logged_losses,
walk AS (
    SELECT DISTINCT
        trial_id, 0::BIGINT AS step, 0 AS epoch, 'inf'::DOUBLE AS best, 0 AS bad, false AS cut, 0.1::DOUBLE AS rate
    FROM losses
    UNION ALL
    SELECT
        trial_id,
        next.step,
        next.epoch,
        if(val_loss < best * 0.9999, val_loss, best),
        if(val_loss < best * 0.9999 OR bad = 5, 0, bad + 1),
        NOT val_loss < best * 0.9999 AND bad = 5 AND rate - rate * 0.2 > 1e-8 AS is_cut,
        if(is_cut, rate * 0.2, rate)
    FROM walk JOIN losses next USING (trial_id)
    WHERE next.step = walk.step + 1
)
SELECT trial_id, epoch, rate AS learning_rate, bad AS bad_epochs, cut AS reduced FROM walk WHERE step > 0
