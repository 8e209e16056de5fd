(
    WITH network AS (SELECT * FROM model_weights WHERE model = 'regressor')
    SELECT *, run AS batch, output * output AS predicted FROM $network_outputs
)
