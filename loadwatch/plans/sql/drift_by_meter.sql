-- Per-meter drift of usable feature lines against the meter's own history.
WITH parsed AS (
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
), prod AS (SELECT * FROM feat WHERE usable AND meter_id IS NOT NULL), blong AS (
    SELECT meter_id, f, x FROM (SELECT meter_id, CAST(precip AS DOUBLE) AS precip, CAST(temp AS DOUBLE) AS temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear, CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year FROM base) UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year))
), plong AS (
    SELECT meter_id, f, x FROM (SELECT meter_id, CAST(precip AS DOUBLE) AS precip, CAST(temp AS DOUBLE) AS temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear, CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year FROM prod) UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year))
), bounds AS (
    SELECT meter_id, f, min(x) AS lo, max(x) AS hi, count(*) AS n FROM blong
    WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL
), pn AS (
    SELECT meter_id, f, count_if(x IS NOT NULL AND NOT isnan(x)) AS n FROM plong GROUP BY ALL
), bb AS (
    SELECT l.meter_id, l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM blong l JOIN bounds b ON b.meter_id = l.meter_id AND b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), pb AS (
    SELECT l.meter_id, l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM plong l JOIN bounds b ON b.meter_id = l.meter_id AND b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), bbk AS (
    SELECT pk.meter_id, bb.f, bb.bin, bb.c
    FROM (SELECT DISTINCT meter_id, f FROM pn) pk JOIN bb ON bb.meter_id = pk.meter_id AND bb.f = pk.f
), shares AS (
    SELECT coalesce(bbk.meter_id, pb.meter_id) AS meter_id, coalesce(bbk.f, pb.f) AS f,
           coalesce(bbk.c, 0) / bounds.n AS p, coalesce(pb.c, 0) / pn.n AS q
    FROM bbk FULL JOIN pb ON bbk.meter_id = pb.meter_id AND bbk.f = pb.f AND bbk.bin = pb.bin
    JOIN pn ON pn.meter_id = coalesce(bbk.meter_id, pb.meter_id) AND pn.f = coalesce(bbk.f, pb.f) JOIN bounds ON bounds.meter_id = coalesce(bbk.meter_id, pb.meter_id) AND bounds.f = coalesce(bbk.f, pb.f)
    WHERE pn.n > 0
), js AS (
    SELECT meter_id, f, sqrt(greatest(0.5 * sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END)
                          + 0.5 * sum(CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END), 0)) AS value
    FROM shares GROUP BY ALL
), drift AS (
    SELECT pn.meter_id, pn.f AS feature,
           CASE WHEN coalesce(bounds.n, 0) > 0 AND pn.n > 0 THEN js.value END AS value,
           coalesce(bounds.n, 0) AS n_baseline, pn.n AS n_production
    FROM pn LEFT JOIN bounds ON bounds.meter_id = pn.meter_id AND bounds.f = pn.f
    LEFT JOIN js ON js.meter_id = pn.meter_id AND js.f = pn.f
)
SELECT meter_id, feature, value, CASE WHEN value IS NULL THEN 'no_data' WHEN value > 0.01 THEN 'breach' ELSE 'ok' END AS status, n_baseline, n_production FROM drift
