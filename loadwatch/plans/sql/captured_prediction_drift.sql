-- Drift of each deployment's distinct logged predictions against the history's demand.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM meter_readings
), base AS (
    SELECT meter_id, site, ts, demand, precip, temp, hour(ts) AS hour, day(ts) AS dayofmonth,
           isodow(ts) - 1 AS dayofweek, dayofyear(ts) AS dayofyear, week(ts) AS weekofyear, year(ts) AS year
    FROM parsed WHERE ts IS NOT NULL
), co AS (SELECT DISTINCT * FROM captured_outputs), blong AS (
    SELECT f, x FROM (SELECT CAST(demand AS DOUBLE) AS demand FROM base) UNPIVOT INCLUDE NULLS (x FOR f IN (demand))
), plong AS (
    SELECT deployment, f, x FROM (SELECT deployment, CAST(demand AS DOUBLE) AS demand FROM (SELECT deployment, prediction AS demand FROM co)) UNPIVOT INCLUDE NULLS (x FOR f IN (demand))
), bounds AS (
    SELECT f, min(x) AS lo, max(x) AS hi, count(*) AS n FROM blong
    WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL
), pn AS (
    SELECT deployment, f, count_if(x IS NOT NULL AND NOT isnan(x)) AS n FROM plong GROUP BY ALL
), bb AS (
    SELECT l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM blong l JOIN bounds b ON b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), pb AS (
    SELECT l.deployment, l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM plong l JOIN bounds b ON b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), bbk AS (
    SELECT pk.deployment, bb.f, bb.bin, bb.c
    FROM (SELECT DISTINCT deployment, f FROM pn) pk JOIN bb ON bb.f = pk.f
), shares AS (
    SELECT coalesce(bbk.deployment, pb.deployment) AS deployment, coalesce(bbk.f, pb.f) AS f,
           coalesce(bbk.c, 0) / bounds.n AS p, coalesce(pb.c, 0) / pn.n AS q
    FROM bbk FULL JOIN pb ON bbk.deployment = pb.deployment AND bbk.f = pb.f AND bbk.bin = pb.bin
    JOIN pn ON pn.deployment = coalesce(bbk.deployment, pb.deployment) AND pn.f = coalesce(bbk.f, pb.f) JOIN bounds ON bounds.f = coalesce(bbk.f, pb.f)
    WHERE pn.n > 0
), js AS (
    SELECT deployment, f, sqrt(greatest(0.5 * sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END)
                          + 0.5 * sum(CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END), 0)) AS value
    FROM shares GROUP BY ALL
), drift AS (
    SELECT pn.deployment, pn.f AS feature,
           CASE WHEN coalesce(bounds.n, 0) > 0 AND pn.n > 0 THEN js.value END AS value,
           coalesce(bounds.n, 0) AS n_baseline, pn.n AS n_production
    FROM pn LEFT JOIN bounds ON bounds.f = pn.f
    LEFT JOIN js ON js.deployment = pn.deployment AND js.f = pn.f
)
SELECT deployment, 'prediction_drift' AS signal, feature, 'jensen_shannon_distance' AS metric, value, 0.01::DOUBLE AS threshold,
       CASE WHEN value IS NULL THEN 'no_data' WHEN value > 0.01 THEN 'breach' ELSE 'ok' END AS status,
       n_baseline, n_production
FROM drift
