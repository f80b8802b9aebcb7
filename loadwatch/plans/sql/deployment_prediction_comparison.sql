-- Daily drift of green predictions against blue predictions of the same day.
WITH co AS (SELECT DISTINCT * FROM captured_outputs),
blue AS (SELECT day, f, x FROM (SELECT day, CAST(prediction AS DOUBLE) AS prediction FROM (SELECT day, prediction FROM co WHERE deployment = 'blue')) UNPIVOT INCLUDE NULLS (x FOR f IN (prediction))),
green AS (SELECT day, f, x FROM (SELECT day, CAST(prediction AS DOUBLE) AS prediction FROM (SELECT day, prediction FROM co WHERE deployment = 'green')) UNPIVOT INCLUDE NULLS (x FOR f IN (prediction))),
blong AS (
    SELECT * FROM blue
), plong AS (
    SELECT * FROM green
), bounds AS (
    SELECT day, f, min(x) AS lo, max(x) AS hi, count(*) AS n FROM blong
    WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY ALL
), pn AS (
    SELECT day, f, count_if(x IS NOT NULL AND NOT isnan(x)) AS n FROM plong GROUP BY ALL
), bb AS (
    SELECT l.day, l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM blong l JOIN bounds b ON b.day = l.day AND b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), pb AS (
    SELECT l.day, l.f, CASE WHEN l.x < b.lo THEN -1 WHEN l.x > b.hi THEN 10 WHEN b.lo = b.hi THEN 0 ELSE least(9, floor((l.x - b.lo) * 10 / (b.hi - b.lo))) END AS bin, count(*) AS c
    FROM plong l JOIN bounds b ON b.day = l.day AND b.f = l.f WHERE l.x IS NOT NULL AND NOT isnan(l.x) GROUP BY ALL
), bbk AS (
    SELECT pk.day, bb.f, bb.bin, bb.c
    FROM (SELECT DISTINCT day, f FROM pn) pk JOIN bb ON bb.day = pk.day AND bb.f = pk.f
), shares AS (
    SELECT coalesce(bbk.day, pb.day) AS day, coalesce(bbk.f, pb.f) AS f,
           coalesce(bbk.c, 0) / bounds.n AS p, coalesce(pb.c, 0) / pn.n AS q
    FROM bbk FULL JOIN pb ON bbk.day = pb.day AND bbk.f = pb.f AND bbk.bin = pb.bin
    JOIN pn ON pn.day = coalesce(bbk.day, pb.day) AND pn.f = coalesce(bbk.f, pb.f) JOIN bounds ON bounds.day = coalesce(bbk.day, pb.day) AND bounds.f = coalesce(bbk.f, pb.f)
    WHERE pn.n > 0
), js AS (
    SELECT day, f, sqrt(greatest(0.5 * sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END)
                          + 0.5 * sum(CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END), 0)) AS value
    FROM shares GROUP BY ALL
), drift AS (
    SELECT pn.day, pn.f AS feature,
           CASE WHEN coalesce(bounds.n, 0) > 0 AND pn.n > 0 THEN js.value END AS value,
           coalesce(bounds.n, 0) AS n_baseline, pn.n AS n_production
    FROM pn LEFT JOIN bounds ON bounds.day = pn.day AND bounds.f = pn.f
    LEFT JOIN js ON js.day = pn.day AND js.f = pn.f
),
days AS (SELECT DISTINCT day FROM co),
bn AS (SELECT day, count_if(x IS NOT NULL AND NOT isnan(x)) AS n FROM blue GROUP BY day)
SELECT days.day, CASE WHEN coalesce(bn.n, 0) > 0 AND coalesce(drift.n_production, 0) > 0 THEN drift.value END AS value,
       CASE WHEN coalesce(bn.n, 0) > 0 AND coalesce(drift.n_production, 0) > 0 THEN
           CASE WHEN drift.value > 0.01 THEN 'breach' ELSE 'ok' END ELSE 'no_data' END AS status,
       coalesce(bn.n, 0) AS n_blue, coalesce(drift.n_production, 0) AS n_green
FROM days LEFT JOIN bn USING (day) LEFT JOIN drift USING (day)
