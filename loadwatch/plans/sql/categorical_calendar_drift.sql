-- Chi-squared test and out-of-bounds rate of hour and dayofweek as categories in the window.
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
),
prod AS (SELECT * FROM feat WHERE usable AND day BETWEEN DATE '2016-01-02' AND DATE '2016-01-03'),
bl AS (SELECT f, CAST(v AS VARCHAR) AS v FROM (SELECT hour, dayofweek FROM base) UNPIVOT (v FOR f IN (hour, dayofweek))),
pl AS (SELECT f, CAST(v AS VARCHAR) AS v FROM (SELECT hour, dayofweek FROM prod) UNPIVOT INCLUDE NULLS (v FOR f IN (hour, dayofweek))),
bc AS (SELECT f, v, count(*) AS a FROM bl GROUP BY ALL),
pc AS (SELECT f, v, count(*) AS b FROM pl WHERE v IS NOT NULL GROUP BY ALL),
tot AS (SELECT fl.f, (SELECT count(*) FROM bl WHERE bl.f = fl.f) AS A, (SELECT count(*) FROM pl WHERE pl.f = fl.f AND v IS NOT NULL) AS B,
               (SELECT count(*) FROM pl WHERE pl.f = fl.f) AS n_all
        FROM (VALUES ('hour'), ('dayofweek')) fl(f)),
cells AS (SELECT coalesce(bc.f, pc.f) AS f, coalesce(bc.a, 0) AS a, coalesce(pc.b, 0) AS b
          FROM bc FULL JOIN pc ON bc.f = pc.f AND bc.v = pc.v),
chi AS (SELECT c.f, count(*) AS k,
               sum(power(CAST(c.a AS DOUBLE) * t.B - CAST(c.b AS DOUBLE) * t.A, 2) / (CAST(t.A AS DOUBLE) * t.B * (c.a + c.b))) AS x2,
               sum(CASE WHEN c.a = 0 THEN c.b ELSE 0 END) AS oob
        FROM cells c JOIN tot t USING (f) GROUP BY c.f),
pv AS (SELECT chi.f, chi.k, chi.x2, chi.oob,
              CASE WHEN chi.k <= 1 OR chi.x2 = 0 THEN 1.0 WHEN chi.x2 > 1000 THEN 0.0
                   ELSE greatest(0.0, 1 - (SELECT sum(exp(((chi.k - 1) / 2.0 + n) * ln(chi.x2 / 2.0) - chi.x2 / 2.0
                                                         - lgamma((chi.k - 1) / 2.0 + n + 1))) FROM range(2000) r(n))) END AS p
       FROM chi)
SELECT 'data_drift' AS signal, t.f AS feature, 'pearsons_chi_squared_test' AS metric,
       CASE WHEN t.A > 0 AND t.B > 0 THEN pv.p END AS value, 0.02::DOUBLE AS threshold,
       CASE WHEN NOT (t.A > 0 AND t.B > 0) THEN 'no_data' WHEN pv.p < 0.02 THEN 'breach' ELSE 'ok' END AS status,
       t.A AS n_baseline, t.B AS n_production
FROM tot t LEFT JOIN pv USING (f)
UNION ALL
SELECT 'data_quality', t.f, 'out_of_bounds_rate',
       CASE WHEN t.A > 0 AND t.B > 0 THEN pv.oob / t.n_all END, 0.05::DOUBLE,
       CASE WHEN NOT (t.A > 0 AND t.B > 0) THEN 'no_data' WHEN pv.oob / t.n_all > 0.05 THEN 'breach' ELSE 'ok' END,
       t.A, t.B
FROM tot t LEFT JOIN pv USING (f)
