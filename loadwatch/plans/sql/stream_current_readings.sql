-- The reading recorded last for each meter and hour.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM later_readings
), usable AS (
    SELECT DISTINCT * EXCLUDE (timeStamp) FROM parsed WHERE ts IS NOT NULL AND isfinite(demand)
)
SELECT meter_id, ts AS timestamp, site, demand, precip, temp, recorded_at
FROM usable QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY recorded_at DESC) = 1
