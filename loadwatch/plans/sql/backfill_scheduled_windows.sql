-- The batch monitor's 17 rows for every scheduled batch run's window.
SELECT * FROM (WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM meter_readings
), base AS (
    SELECT meter_id, site, ts, demand, precip, temp, hour(ts) AS hour, day(ts) AS dayofmonth,
           isodow(ts) - 1 AS dayofweek, dayofyear(ts) AS dayofyear, week(ts) AS weekofyear, year(ts) AS year
    FROM parsed WHERE ts IS NOT NULL
), lines AS (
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
), runs AS (
    SELECT run_id,
           CASE WHEN regexp_full_match(window_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN CAST(timezone('UTC', try_cast(window_start AS TIMESTAMPTZ)) AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(window_end, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN CAST(timezone('UTC', try_cast(window_end AS TIMESTAMPTZ)) AS DATE) END AS end_date
    FROM monitor_windows WHERE monitor = 'batch'
), okruns AS (SELECT * FROM runs WHERE start_date IS NOT NULL AND end_date IS NOT NULL), blong AS (
    SELECT f, x FROM (SELECT CAST(demand AS DOUBLE) AS demand FROM base) UNPIVOT INCLUDE NULLS (x FOR f IN (demand))
), plong AS (
    SELECT run_id, f, x FROM (SELECT run_id, CAST(demand AS DOUBLE) AS demand FROM (SELECT r.run_id, p.prediction AS demand FROM okruns r JOIN preds p ON p.fname = 'predictions.csv' AND p.day BETWEEN r.start_date AND r.end_date)) UNPIVOT INCLUDE NULLS (x FOR f IN (demand))
), bounds AS (
    SELECT f, min(x) AS lo, max(x) AS hi, count(*) AS n FROM blong
    WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL
), pn AS (
    SELECT run_id, f, count_if(x IS NOT NULL AND NOT isnan(x)) AS n FROM plong GROUP BY ALL
), bb AS (
    SELECT l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM blong l JOIN bounds b ON b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), pb AS (
    SELECT l.run_id, l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM plong l JOIN bounds b ON b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), bbk AS (
    SELECT pk.run_id, bb.f, bb.bin, bb.c
    FROM (SELECT DISTINCT run_id, f FROM pn) pk JOIN bb ON bb.f = pk.f
), shares AS (
    SELECT coalesce(bbk.run_id, pb.run_id) AS run_id, coalesce(bbk.f, pb.f) AS f,
           coalesce(bbk.c, 0) / bounds.n AS p, coalesce(pb.c, 0) / pn.n AS q
    FROM bbk FULL JOIN pb ON bbk.run_id = pb.run_id AND bbk.f = pb.f AND bbk.bin = pb.bin
    JOIN pn ON pn.run_id = coalesce(bbk.run_id, pb.run_id) AND pn.f = coalesce(bbk.f, pb.f) JOIN bounds ON bounds.f = coalesce(bbk.f, pb.f)
    WHERE pn.n > 0
), js AS (
    SELECT run_id, f, sqrt(greatest(0.5 * sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END)
                          + 0.5 * sum(CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END), 0)) AS value
    FROM shares GROUP BY ALL
), drift AS (
    SELECT pn.run_id, pn.f AS feature,
           CASE WHEN coalesce(bounds.n, 0) > 0 AND pn.n > 0 THEN js.value END AS value,
           coalesce(bounds.n, 0) AS n_baseline, pn.n AS n_production
    FROM pn LEFT JOIN bounds ON bounds.f = pn.f
    LEFT JOIN js ON js.run_id = pn.run_id AND js.f = pn.f
),
fl AS (SELECT * FROM (VALUES ('demand')) t(feature)), bn AS (SELECT f AS feature, n FROM bounds)
SELECT r.run_id, 'prediction_drift' AS signal, fl.feature, 'jensen_shannon_distance' AS metric, d.value, 0.01::DOUBLE AS threshold,
       CASE WHEN d.value IS NULL THEN 'no_data' WHEN d.value > 0.01 THEN 'breach' ELSE 'ok' END AS status,
       coalesce(bn.n, 0) AS n_baseline, coalesce(d.n_production, 0) AS n_production
FROM okruns r CROSS JOIN fl LEFT JOIN bn USING (feature) LEFT JOIN drift d ON d.run_id = r.run_id AND d.feature = fl.feature)
UNION ALL SELECT * FROM (WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM meter_readings
), base AS (
    SELECT meter_id, site, ts, demand, precip, temp, hour(ts) AS hour, day(ts) AS dayofmonth,
           isodow(ts) - 1 AS dayofweek, dayofyear(ts) AS dayofyear, week(ts) AS weekofyear, year(ts) AS year
    FROM parsed WHERE ts IS NOT NULL
), lines AS (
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
), runs AS (
    SELECT run_id,
           CASE WHEN regexp_full_match(window_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN CAST(timezone('UTC', try_cast(window_start AS TIMESTAMPTZ)) AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(window_end, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN CAST(timezone('UTC', try_cast(window_end AS TIMESTAMPTZ)) AS DATE) END AS end_date
    FROM monitor_windows WHERE monitor = 'batch'
), okruns AS (SELECT * FROM runs WHERE start_date IS NOT NULL AND end_date IS NOT NULL), blong AS (
    SELECT f, x FROM (SELECT CAST(precip AS DOUBLE) AS precip, CAST(temp AS DOUBLE) AS temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear, CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year FROM base) UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year))
), plong AS (
    SELECT run_id, f, x FROM (SELECT run_id, CAST(precip AS DOUBLE) AS precip, CAST(temp AS DOUBLE) AS temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear, CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year FROM (SELECT r.run_id, f.* FROM okruns r JOIN feat f ON f.usable AND f.day BETWEEN r.start_date AND r.end_date)) UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year))
), bounds AS (
    SELECT f, min(x) AS lo, max(x) AS hi, count(*) AS n FROM blong
    WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL
), pn AS (
    SELECT run_id, f, count_if(x IS NOT NULL AND NOT isnan(x)) AS n FROM plong GROUP BY ALL
), bb AS (
    SELECT l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM blong l JOIN bounds b ON b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), pb AS (
    SELECT l.run_id, l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM plong l JOIN bounds b ON b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), bbk AS (
    SELECT pk.run_id, bb.f, bb.bin, bb.c
    FROM (SELECT DISTINCT run_id, f FROM pn) pk JOIN bb ON bb.f = pk.f
), shares AS (
    SELECT coalesce(bbk.run_id, pb.run_id) AS run_id, coalesce(bbk.f, pb.f) AS f,
           coalesce(bbk.c, 0) / bounds.n AS p, coalesce(pb.c, 0) / pn.n AS q
    FROM bbk FULL JOIN pb ON bbk.run_id = pb.run_id AND bbk.f = pb.f AND bbk.bin = pb.bin
    JOIN pn ON pn.run_id = coalesce(bbk.run_id, pb.run_id) AND pn.f = coalesce(bbk.f, pb.f) JOIN bounds ON bounds.f = coalesce(bbk.f, pb.f)
    WHERE pn.n > 0
), js AS (
    SELECT run_id, f, sqrt(greatest(0.5 * sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END)
                          + 0.5 * sum(CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END), 0)) AS value
    FROM shares GROUP BY ALL
), drift AS (
    SELECT pn.run_id, pn.f AS feature,
           CASE WHEN coalesce(bounds.n, 0) > 0 AND pn.n > 0 THEN js.value END AS value,
           coalesce(bounds.n, 0) AS n_baseline, pn.n AS n_production
    FROM pn LEFT JOIN bounds ON bounds.f = pn.f
    LEFT JOIN js ON js.run_id = pn.run_id AND js.f = pn.f
),
fl AS (SELECT * FROM (VALUES ('precip'), ('temp'), ('hour'), ('dayofmonth'), ('dayofweek'), ('dayofyear'), ('weekofyear'), ('year')) t(feature)), bn AS (SELECT f AS feature, n FROM bounds)
SELECT r.run_id, 'data_drift' AS signal, fl.feature, 'jensen_shannon_distance' AS metric, d.value, 0.01::DOUBLE AS threshold,
       CASE WHEN d.value IS NULL THEN 'no_data' WHEN d.value > 0.01 THEN 'breach' ELSE 'ok' END AS status,
       coalesce(bn.n, 0) AS n_baseline, coalesce(d.n_production, 0) AS n_production
FROM okruns r CROSS JOIN fl LEFT JOIN bn USING (feature) LEFT JOIN drift d ON d.run_id = r.run_id AND d.feature = fl.feature)
UNION ALL SELECT * FROM (WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM meter_readings
), base AS (
    SELECT meter_id, site, ts, demand, precip, temp, hour(ts) AS hour, day(ts) AS dayofmonth,
           isodow(ts) - 1 AS dayofweek, dayofyear(ts) AS dayofyear, week(ts) AS weekofyear, year(ts) AS year
    FROM parsed WHERE ts IS NOT NULL
), lines AS (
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
), runs AS (
    SELECT run_id,
           CASE WHEN regexp_full_match(window_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN CAST(timezone('UTC', try_cast(window_start AS TIMESTAMPTZ)) AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(window_end, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN CAST(timezone('UTC', try_cast(window_end AS TIMESTAMPTZ)) AS DATE) END AS end_date
    FROM monitor_windows WHERE monitor = 'batch'
), okruns AS (SELECT * FROM runs WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
prod AS (SELECT r.run_id, f.* FROM okruns r JOIN feat f ON f.usable AND f.day BETWEEN r.start_date AND r.end_date),
plong AS (SELECT run_id, f, x FROM (SELECT run_id, CAST(precip AS DOUBLE) AS precip, CAST(temp AS DOUBLE) AS temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear, CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year FROM prod) UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year))),
q AS (SELECT run_id, f AS feature, count(*) AS n, count_if(x IS NULL OR isnan(x)) AS m FROM plong GROUP BY ALL),
fl AS (SELECT * FROM (VALUES ('precip'), ('temp'), ('hour'), ('dayofmonth'), ('dayofweek'), ('dayofyear'), ('weekofyear'), ('year')) t(feature))
SELECT r.run_id, 'data_quality' AS signal, fl.feature, 'null_value_rate' AS metric,
       CASE WHEN coalesce(q.n, 0) > 0 THEN q.m / q.n END AS value, 0.05::DOUBLE AS threshold,
       CASE WHEN coalesce(q.n, 0) = 0 THEN 'no_data' WHEN q.m / q.n > 0.05 THEN 'breach' ELSE 'ok' END AS status,
       (SELECT count(*) FROM base) AS n_baseline, coalesce(q.n, 0) AS n_production
FROM okruns r CROSS JOIN fl LEFT JOIN q ON q.run_id = r.run_id AND q.feature = fl.feature)
