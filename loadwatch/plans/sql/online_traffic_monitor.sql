-- Each deployment's December 2016 traffic against its January 2016 traffic.
SELECT * FROM (WITH blong AS (
    SELECT deployment, f, x FROM (SELECT deployment, CAST(prediction AS DOUBLE) AS prediction FROM (SELECT * FROM (SELECT DISTINCT * FROM captured_outputs) WHERE request_time >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND request_time < TIMESTAMPTZ '2016-02-01 00:00:00+00')) UNPIVOT INCLUDE NULLS (x FOR f IN (prediction))
), plong AS (
    SELECT deployment, f, x FROM (SELECT deployment, CAST(prediction AS DOUBLE) AS prediction FROM (SELECT * FROM (SELECT DISTINCT * FROM captured_outputs) WHERE request_time >= TIMESTAMPTZ '2016-12-01 00:00:00+00' AND request_time < TIMESTAMPTZ '2017-01-01 00:00:00+00')) UNPIVOT INCLUDE NULLS (x FOR f IN (prediction))
), bounds AS (
    SELECT deployment, f, min(x) AS lo, max(x) AS hi, count(*) AS n FROM blong
    WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL
), pn AS (
    SELECT deployment, f, count_if(x IS NOT NULL AND NOT isnan(x)) AS n FROM plong GROUP BY ALL
), bb AS (
    SELECT l.deployment, l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM blong l JOIN bounds b ON b.deployment = l.deployment AND b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), pb AS (
    SELECT l.deployment, l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM plong l JOIN bounds b ON b.deployment = l.deployment AND b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), bbk AS (
    SELECT pk.deployment, bb.f, bb.bin, bb.c
    FROM (SELECT DISTINCT deployment, f FROM pn) pk JOIN bb ON bb.deployment = pk.deployment AND bb.f = pk.f
), shares AS (
    SELECT coalesce(bbk.deployment, pb.deployment) AS deployment, coalesce(bbk.f, pb.f) AS f,
           coalesce(bbk.c, 0) / bounds.n AS p, coalesce(pb.c, 0) / pn.n AS q
    FROM bbk FULL JOIN pb ON bbk.deployment = pb.deployment AND bbk.f = pb.f AND bbk.bin = pb.bin
    JOIN pn ON pn.deployment = coalesce(bbk.deployment, pb.deployment) AND pn.f = coalesce(bbk.f, pb.f) JOIN bounds ON bounds.deployment = coalesce(bbk.deployment, pb.deployment) AND bounds.f = coalesce(bbk.f, pb.f)
    WHERE pn.n > 0
), js AS (
    SELECT deployment, f, sqrt(greatest(0.5 * sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END)
                          + 0.5 * sum(CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END), 0)) AS value
    FROM shares GROUP BY ALL
), drift AS (
    SELECT pn.deployment, pn.f AS feature,
           CASE WHEN coalesce(bounds.n, 0) > 0 AND pn.n > 0 THEN js.value END AS value,
           coalesce(bounds.n, 0) AS n_baseline, pn.n AS n_production
    FROM pn LEFT JOIN bounds ON bounds.deployment = pn.deployment AND bounds.f = pn.f
    LEFT JOIN js ON js.deployment = pn.deployment AND js.f = pn.f
),
deps AS (SELECT DISTINCT deployment FROM captured_outputs WHERE (request_time >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND request_time < TIMESTAMPTZ '2016-02-01 00:00:00+00') OR (request_time >= TIMESTAMPTZ '2016-12-01 00:00:00+00' AND request_time < TIMESTAMPTZ '2017-01-01 00:00:00+00')),
fl AS (SELECT * FROM (VALUES ('prediction')) t(feature))
SELECT deps.deployment, 'prediction_drift' AS signal, fl.feature, 'jensen_shannon_distance' AS metric, d.value, 0.01::DOUBLE AS threshold,
       CASE WHEN d.value IS NULL THEN 'no_data' WHEN d.value > 0.01 THEN 'breach' ELSE 'ok' END AS status,
       coalesce(b.n, 0) AS n_baseline, coalesce(d.n_production, 0) AS n_production
FROM deps CROSS JOIN fl LEFT JOIN bounds b ON b.deployment = deps.deployment AND b.f = fl.feature
LEFT JOIN drift d ON d.deployment = deps.deployment AND d.feature = fl.feature)
UNION ALL SELECT * FROM (WITH blong AS (
    SELECT deployment, f, x FROM (SELECT deployment, CAST(precip AS DOUBLE) AS precip, CAST(temp AS DOUBLE) AS temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear, CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year FROM (SELECT * FROM (SELECT DISTINCT * FROM captured_inputs) WHERE request_time >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND request_time < TIMESTAMPTZ '2016-02-01 00:00:00+00')) UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year))
), plong AS (
    SELECT deployment, f, x FROM (SELECT deployment, CAST(precip AS DOUBLE) AS precip, CAST(temp AS DOUBLE) AS temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear, CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year FROM (SELECT * FROM (SELECT DISTINCT * FROM captured_inputs) WHERE request_time >= TIMESTAMPTZ '2016-12-01 00:00:00+00' AND request_time < TIMESTAMPTZ '2017-01-01 00:00:00+00')) UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year))
), bounds AS (
    SELECT deployment, f, min(x) AS lo, max(x) AS hi, count(*) AS n FROM blong
    WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL
), pn AS (
    SELECT deployment, f, count_if(x IS NOT NULL AND NOT isnan(x)) AS n FROM plong GROUP BY ALL
), bb AS (
    SELECT l.deployment, l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM blong l JOIN bounds b ON b.deployment = l.deployment AND b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), pb AS (
    SELECT l.deployment, l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM plong l JOIN bounds b ON b.deployment = l.deployment AND b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), bbk AS (
    SELECT pk.deployment, bb.f, bb.bin, bb.c
    FROM (SELECT DISTINCT deployment, f FROM pn) pk JOIN bb ON bb.deployment = pk.deployment AND bb.f = pk.f
), shares AS (
    SELECT coalesce(bbk.deployment, pb.deployment) AS deployment, coalesce(bbk.f, pb.f) AS f,
           coalesce(bbk.c, 0) / bounds.n AS p, coalesce(pb.c, 0) / pn.n AS q
    FROM bbk FULL JOIN pb ON bbk.deployment = pb.deployment AND bbk.f = pb.f AND bbk.bin = pb.bin
    JOIN pn ON pn.deployment = coalesce(bbk.deployment, pb.deployment) AND pn.f = coalesce(bbk.f, pb.f) JOIN bounds ON bounds.deployment = coalesce(bbk.deployment, pb.deployment) AND bounds.f = coalesce(bbk.f, pb.f)
    WHERE pn.n > 0
), js AS (
    SELECT deployment, f, sqrt(greatest(0.5 * sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END)
                          + 0.5 * sum(CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END), 0)) AS value
    FROM shares GROUP BY ALL
), drift AS (
    SELECT pn.deployment, pn.f AS feature,
           CASE WHEN coalesce(bounds.n, 0) > 0 AND pn.n > 0 THEN js.value END AS value,
           coalesce(bounds.n, 0) AS n_baseline, pn.n AS n_production
    FROM pn LEFT JOIN bounds ON bounds.deployment = pn.deployment AND bounds.f = pn.f
    LEFT JOIN js ON js.deployment = pn.deployment AND js.f = pn.f
),
deps AS (SELECT DISTINCT deployment FROM captured_inputs WHERE (request_time >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND request_time < TIMESTAMPTZ '2016-02-01 00:00:00+00') OR (request_time >= TIMESTAMPTZ '2016-12-01 00:00:00+00' AND request_time < TIMESTAMPTZ '2017-01-01 00:00:00+00')),
fl AS (SELECT * FROM (VALUES ('precip'), ('temp'), ('hour'), ('dayofmonth'), ('dayofweek'), ('dayofyear'), ('weekofyear'), ('year')) t(feature))
SELECT deps.deployment, 'data_drift' AS signal, fl.feature, 'jensen_shannon_distance' AS metric, d.value, 0.01::DOUBLE AS threshold,
       CASE WHEN d.value IS NULL THEN 'no_data' WHEN d.value > 0.01 THEN 'breach' ELSE 'ok' END AS status,
       coalesce(b.n, 0) AS n_baseline, coalesce(d.n_production, 0) AS n_production
FROM deps CROSS JOIN fl LEFT JOIN bounds b ON b.deployment = deps.deployment AND b.f = fl.feature
LEFT JOIN drift d ON d.deployment = deps.deployment AND d.feature = fl.feature)
UNION ALL SELECT * FROM (WITH ci AS (SELECT DISTINCT * FROM captured_inputs),
b AS (SELECT deployment, count(*) AS n FROM ci WHERE request_time >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND request_time < TIMESTAMPTZ '2016-02-01 00:00:00+00' GROUP BY ALL),
p AS (SELECT * FROM ci WHERE request_time >= TIMESTAMPTZ '2016-12-01 00:00:00+00' AND request_time < TIMESTAMPTZ '2017-01-01 00:00:00+00'),
plong AS (SELECT deployment, f, x FROM (SELECT deployment, CAST(precip AS DOUBLE) AS precip, CAST(temp AS DOUBLE) AS temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear, CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year FROM p) UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year))),
q AS (SELECT deployment, f AS feature, count(*) AS n, count_if(x IS NULL OR isnan(x)) AS m FROM plong GROUP BY ALL),
deps AS (SELECT deployment FROM b UNION SELECT DISTINCT deployment FROM p),
fl AS (SELECT * FROM (VALUES ('precip'), ('temp'), ('hour'), ('dayofmonth'), ('dayofweek'), ('dayofyear'), ('weekofyear'), ('year')) t(feature))
SELECT deps.deployment, 'data_quality' AS signal, fl.feature, 'null_value_rate' AS metric,
       CASE WHEN coalesce(q.n, 0) > 0 THEN q.m / q.n END AS value, 0.05::DOUBLE AS threshold,
       CASE WHEN coalesce(q.n, 0) = 0 THEN 'no_data' WHEN q.m / q.n > 0.05 THEN 'breach' ELSE 'ok' END AS status,
       coalesce(b.n, 0) AS n_baseline, coalesce(q.n, 0) AS n_production
FROM deps CROSS JOIN fl LEFT JOIN b USING (deployment) LEFT JOIN q ON q.deployment = deps.deployment AND q.feature = fl.feature)
