-- Distinct captured rows whose calendar features disagree with their index hour.
WITH ci AS (SELECT DISTINCT * FROM captured_inputs),
p AS (SELECT *, CASE WHEN regexp_full_match(row_index, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(row_index, '%Y-%m-%d %H:%M:%S') END AS ts FROM ci),
b AS (SELECT correlation_id, row_pos, row_index, list_filter([
        CASE WHEN ts IS NULL OR hour IS DISTINCT FROM hour(ts) THEN 'hour' END,
        CASE WHEN ts IS NULL OR dayofmonth IS DISTINCT FROM day(ts) THEN 'dayofmonth' END,
        CASE WHEN ts IS NULL OR dayofweek IS DISTINCT FROM isodow(ts) - 1 THEN 'dayofweek' END,
        CASE WHEN ts IS NULL OR dayofyear IS DISTINCT FROM dayofyear(ts) THEN 'dayofyear' END,
        CASE WHEN ts IS NULL OR weekofyear IS DISTINCT FROM week(ts) THEN 'weekofyear' END,
        CASE WHEN ts IS NULL OR year IS DISTINCT FROM year(ts) THEN 'year' END], lambda x: x IS NOT NULL) AS bad_columns
      FROM p)
SELECT * FROM b WHERE len(bad_columns) > 0
