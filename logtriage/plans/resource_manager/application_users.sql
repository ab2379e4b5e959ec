SELECT DISTINCT * FROM app_activations
