-- Each distinct captured input with its logged prediction or NULL.
WITH ci AS (SELECT DISTINCT * FROM captured_inputs), co AS (SELECT DISTINCT correlation_id, row_pos, prediction FROM captured_outputs)
SELECT ci.correlation_id, ci.row_pos, ci.row_index, ci.request_time, ci.deployment, ci.day, ci.precip, ci.temp,
       ci.hour, ci.dayofmonth, ci.dayofweek, ci.dayofyear, ci.weekofyear, ci.year, co.prediction
FROM ci LEFT JOIN co USING (correlation_id, row_pos)
