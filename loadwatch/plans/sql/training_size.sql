-- Row counts of the training step.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM meter_readings
)
SELECT count(*) AS rows_read, count_if(ts < TIMESTAMP '2015-01-01') AS rows_before_cutoff,
       count_if(ts < TIMESTAMP '2015-01-01' AND demand IS NOT NULL AND NOT isnan(demand) AND precip IS NOT NULL
                AND NOT isnan(precip) AND temp IS NOT NULL AND NOT isnan(temp)) AS training_size,
       count_if(ts IS NULL) AS rows_unparsed
FROM parsed
