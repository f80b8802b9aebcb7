-- One row per distinct feature file path.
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
)
SELECT file_path, any_value(day) AS file_date,
       starts_with(any_value(fname), 'energy_features_') AND ends_with(any_value(fname), '.csv') AS matches,
       count(*) AS n_lines,
       starts_with(any_value(fname), 'energy_features_') AND ends_with(any_value(fname), '.csv') AND any_value(day) IS NOT NULL AS usable
FROM lines GROUP BY file_path
