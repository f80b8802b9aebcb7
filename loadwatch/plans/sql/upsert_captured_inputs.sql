-- One row per distinct captured input.
SELECT DISTINCT * FROM captured_inputs
