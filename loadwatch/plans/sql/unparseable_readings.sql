-- History rows whose time does not parse, with the reason.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM meter_readings
)
SELECT meter_id, site, timeStamp,
       CASE WHEN timeStamp IS NULL THEN 'null' WHEN trim(timeStamp) = '' THEN 'empty' ELSE 'format' END AS reason
FROM parsed WHERE ts IS NULL
