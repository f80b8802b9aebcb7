-- Drift of distinct captured inputs in each 30-day window ending 2016-01-02 .. 2017-01-01.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM meter_readings
), base AS (
    SELECT meter_id, site, ts, demand, precip, temp, hour(ts) AS hour, day(ts) AS dayofmonth,
           isodow(ts) - 1 AS dayofweek, dayofyear(ts) AS dayofyear, week(ts) AS weekofyear, year(ts) AS year
    FROM parsed WHERE ts IS NOT NULL
), ci AS (SELECT DISTINCT * FROM captured_inputs),
ends AS (SELECT CAST(e AS DATE) AS window_end FROM range(DATE '2016-01-02', DATE '2017-01-02', INTERVAL 1 DAY) t(e)),
win AS (SELECT ends.window_end, ci.* FROM ends JOIN ci ON ci.request_time >= CAST(ends.window_end - INTERVAL 30 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
        AND ci.request_time < CAST(ends.window_end AS TIMESTAMP) AT TIME ZONE 'UTC'),
blong AS (
    SELECT f, x FROM (SELECT CAST(precip AS DOUBLE) AS precip, CAST(temp AS DOUBLE) AS temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear, CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year FROM base) UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year))
), plong AS (
    SELECT window_end, f, x FROM (SELECT window_end, CAST(precip AS DOUBLE) AS precip, CAST(temp AS DOUBLE) AS temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear, CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year FROM win) UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year))
), bounds AS (
    SELECT f, min(x) AS lo, max(x) AS hi, count(*) AS n FROM blong
    WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL
), pn AS (
    SELECT window_end, f, count_if(x IS NOT NULL AND NOT isnan(x)) AS n FROM plong GROUP BY ALL
), bb AS (
    SELECT l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM blong l JOIN bounds b ON b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), pb AS (
    SELECT l.window_end, l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM plong l JOIN bounds b ON b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), bbk AS (
    SELECT pk.window_end, bb.f, bb.bin, bb.c
    FROM (SELECT DISTINCT window_end, f FROM pn) pk JOIN bb ON bb.f = pk.f
), shares AS (
    SELECT coalesce(bbk.window_end, pb.window_end) AS window_end, coalesce(bbk.f, pb.f) AS f,
           coalesce(bbk.c, 0) / bounds.n AS p, coalesce(pb.c, 0) / pn.n AS q
    FROM bbk FULL JOIN pb ON bbk.window_end = pb.window_end AND bbk.f = pb.f AND bbk.bin = pb.bin
    JOIN pn ON pn.window_end = coalesce(bbk.window_end, pb.window_end) AND pn.f = coalesce(bbk.f, pb.f) JOIN bounds ON bounds.f = coalesce(bbk.f, pb.f)
    WHERE pn.n > 0
), js AS (
    SELECT window_end, f, sqrt(greatest(0.5 * sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END)
                          + 0.5 * sum(CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END), 0)) AS value
    FROM shares GROUP BY ALL
), drift AS (
    SELECT pn.window_end, pn.f AS feature,
           CASE WHEN coalesce(bounds.n, 0) > 0 AND pn.n > 0 THEN js.value END AS value,
           coalesce(bounds.n, 0) AS n_baseline, pn.n AS n_production
    FROM pn LEFT JOIN bounds ON bounds.f = pn.f
    LEFT JOIN js ON js.window_end = pn.window_end AND js.f = pn.f
)
SELECT window_end, feature, value, CASE WHEN value IS NULL THEN 'no_data' WHEN value > 0.01 THEN 'breach' ELSE 'ok' END AS status, n_production FROM drift
