-- Mean absolute error of each day's logged predictions against the demand recorded last.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM later_readings
), recorded AS (
    SELECT meter_id, ts, max_by(demand, recorded_at) AS demand
    FROM parsed WHERE ts IS NOT NULL AND isfinite(demand) GROUP BY ALL
), lines AS (
    SELECT CAST(try_strptime(regexp_extract(file_path, '(\d{4}/\d{2}/\d{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS day,
           CASE WHEN json_valid(replace(value, '''', '"')) AND json_type(replace(value, '''', '"')) = 'ARRAY'
                THEN replace(value, '''', '"')::JSON END AS arr
    FROM hourly_prediction_lines
), logged AS (
    SELECT day, TRY_CAST(trim(json_extract_string(arr, '$[1]')) AS DOUBLE) AS prediction,
           TRY_CAST(regexp_extract(json_extract_string(arr, '$[0]'), '^energy_features_m(\d+).*\.csv$', 1) AS BIGINT) AS meter_id,
           CASE WHEN regexp_full_match(trim(json_extract_string(arr, '$[2]')), '1?\d|2[0-3]')
                THEN day + to_hours(TRY_CAST(trim(json_extract_string(arr, '$[2]')) AS INTEGER)) END AS ts
    FROM lines
)
SELECT day, count(*) AS n_predictions, count(demand) AS n_matched, avg(abs(prediction - demand)) AS mae
FROM logged LEFT JOIN recorded USING (meter_id, ts)
WHERE day IS NOT NULL AND isfinite(prediction) GROUP BY day
