-- Captured keys present on only one side.
WITH ci AS (SELECT DISTINCT correlation_id, row_pos, deployment, day FROM captured_inputs),
co AS (SELECT DISTINCT correlation_id, row_pos, deployment, day FROM captured_outputs)
SELECT correlation_id, row_pos, deployment, day, 'input_only' AS side FROM ci
WHERE NOT EXISTS (SELECT 1 FROM co WHERE co.correlation_id = ci.correlation_id AND co.row_pos = ci.row_pos)
UNION ALL
SELECT correlation_id, row_pos, deployment, day, 'output_only' FROM co
WHERE NOT EXISTS (SELECT 1 FROM ci WHERE ci.correlation_id = co.correlation_id AND ci.row_pos = co.row_pos)
