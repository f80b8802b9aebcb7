-- Rows read, kept and kept with a NULL by both window preparations.
WITH lines AS (
    SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS fname,
           CASE WHEN regexp_matches(file_path, '\d{4}/\d{2}/\d{2}/[^/]*$') THEN CAST(try_strptime(
               regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1) || '-' ||
               regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2) || '-' ||
               regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '%Y-%m-%d') AS DATE) END AS day
    FROM daily_features
), feat AS (
    SELECT file_path, fname, day,
           starts_with(fname, 'energy_features_') AND ends_with(fname, '.csv') AND day IS NOT NULL AS usable,
           TRY_CAST(NULLIF(regexp_extract(fname, '^energy_features_m(\d+).*\.csv$', 1), '') AS BIGINT) AS meter_id,
           CASE WHEN isnan(TRY_CAST(trim(precip) AS DOUBLE)) OR isinf(TRY_CAST(trim(precip) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(precip) AS DOUBLE) END AS precip,
           CASE WHEN isnan(TRY_CAST(trim(temp) AS DOUBLE)) OR isinf(TRY_CAST(trim(temp) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(temp) AS DOUBLE) END AS temp,
           TRY_CAST(trim(hour) AS INTEGER) AS hour, TRY_CAST(trim(dayofmonth) AS INTEGER) AS dayofmonth,
           TRY_CAST(trim(dayofweek) AS INTEGER) AS dayofweek, TRY_CAST(trim(dayofyear) AS INTEGER) AS dayofyear,
           TRY_CAST(trim(weekofyear) AS INTEGER) AS weekofyear, TRY_CAST(trim(year) AS INTEGER) AS year
    FROM lines
), plines AS (
    SELECT file_path, value, regexp_extract(file_path, '([^/]*)$', 1) AS fname,
           CASE WHEN regexp_matches(file_path, '\d{4}/\d{2}/\d{2}/[^/]*$') THEN CAST(try_strptime(
               regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1) || '-' ||
               regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2) || '-' ||
               regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3), '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN json_valid(replace(value, '''', '"')) AND json_type(replace(value, '''', '"')) = 'ARRAY'
                THEN replace(value, '''', '"')::JSON END AS arr
    FROM prediction_lines
), preds AS (
    SELECT file_path, value, fname, day, json_extract_string(arr, '$[0]') AS inputfile,
           CASE WHEN isnan(TRY_CAST(trim(json_extract_string(arr, '$[1]')) AS DOUBLE))
                  OR isinf(TRY_CAST(trim(json_extract_string(arr, '$[1]')) AS DOUBLE)) THEN NULL
                ELSE TRY_CAST(trim(json_extract_string(arr, '$[1]')) AS DOUBLE) END AS prediction
    FROM plines
)
SELECT 'features' AS source, count(*) AS rows_read, count_if(usable AND day BETWEEN DATE '2016-01-02' AND DATE '2016-01-03') AS rows_kept,
       count_if(usable AND day BETWEEN DATE '2016-01-02' AND DATE '2016-01-03' AND (precip IS NULL OR temp IS NULL OR hour IS NULL OR dayofmonth IS NULL
                OR dayofweek IS NULL OR dayofyear IS NULL OR weekofyear IS NULL OR year IS NULL)) AS rows_null_value
FROM feat
UNION ALL
SELECT 'predictions', count(*), count_if(fname = 'predictions.csv' AND day BETWEEN DATE '2016-01-02' AND DATE '2016-01-03'),
       count_if(fname = 'predictions.csv' AND day BETWEEN DATE '2016-01-02' AND DATE '2016-01-03' AND prediction IS NULL)
FROM preds
