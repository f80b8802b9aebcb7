-- Every history row with its parsed time or NULL.
SELECT meter_id, site,
       CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
            THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS timestamp,
       demand, precip, temp
FROM meter_readings
