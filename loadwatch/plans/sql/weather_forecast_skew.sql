-- Weather given to batch scoring less the weather recorded later, per day and feature.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM later_readings
), recorded AS (
    SELECT meter_id, ts, precip AS precip_recorded, temp AS temp_recorded
    FROM parsed WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY recorded_at DESC) = 1
), given AS (
    SELECT CAST(try_strptime(regexp_extract(file_path, '(\d{4}/\d{2}/\d{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS day,
           TRY_CAST(regexp_extract(file_path, '/energy_features_m(\d+)[^/]*\.csv$', 1) AS BIGINT) AS meter_id,
           TRY_CAST(trim(hour) AS INTEGER) AS hour,
           TRY_CAST(trim(precip) AS DOUBLE) AS precip, TRY_CAST(trim(temp) AS DOUBLE) AS temp
    FROM daily_features
), pairs AS (
    SELECT day, precip, temp, precip_recorded, temp_recorded
    FROM given LEFT JOIN recorded ON recorded.meter_id = given.meter_id AND recorded.ts = day + to_hours(hour) AND hour BETWEEN 0 AND 23
    WHERE day IS NOT NULL AND given.meter_id IS NOT NULL
), long AS (
    SELECT day, 'precip' AS feature, precip AS x, precip_recorded AS y FROM pairs
    UNION ALL SELECT day, 'temp', temp, temp_recorded FROM pairs
), differences AS (
    SELECT day, feature, CASE WHEN isfinite(x) AND isfinite(y) AND x <> -999 AND y <> -999 THEN x - y END AS d FROM long
)
SELECT day, feature, count(*) AS n_lines, count(d) AS n_pairs, avg(d) AS mean_difference, avg(abs(d)) AS mean_abs_difference
FROM differences GROUP BY day, feature
