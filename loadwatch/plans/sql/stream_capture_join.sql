-- Distinct captured inputs paired with distinct outputs of the same key and request time.
WITH ci AS (SELECT DISTINCT * FROM captured_inputs), co AS (SELECT DISTINCT * FROM captured_outputs)
SELECT ci.correlation_id, ci.row_pos, ci.request_time, ci.deployment, ci.day, ci.precip, ci.temp, ci.hour,
       ci.dayofmonth, ci.dayofweek, ci.dayofyear, ci.weekofyear, ci.year, co.prediction
FROM ci JOIN co ON ci.correlation_id = co.correlation_id AND ci.row_pos = co.row_pos AND ci.request_time = co.request_time
