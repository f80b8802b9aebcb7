-- Daily count, mean, sample deviation and range of decoded predictions.
WITH plines AS (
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
SELECT day, count(*) AS n, avg(prediction) AS mean, stddev_samp(prediction) AS stddev,
       min(prediction) AS min, max(prediction) AS max
FROM preds WHERE day IS NOT NULL AND prediction IS NOT NULL GROUP BY day
