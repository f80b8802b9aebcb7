-- History strictly before 2015 with parsed time and calendar features.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM meter_readings
), base AS (
    SELECT meter_id, site, ts, demand, precip, temp, hour(ts) AS hour, day(ts) AS dayofmonth,
           isodow(ts) - 1 AS dayofweek, dayofyear(ts) AS dayofyear, week(ts) AS weekofyear, year(ts) AS year
    FROM parsed WHERE ts IS NOT NULL
)
SELECT ts AS timestamp, meter_id, site, demand, precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year
FROM base WHERE ts < TIMESTAMP '2015-01-01 00:00:00'
