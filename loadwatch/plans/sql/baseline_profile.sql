-- Per column of the baseline: rows, missing values, finite bounds, ten bin counts.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM meter_readings
), base AS (
    SELECT demand, precip, temp, hour(ts) AS hour, day(ts) AS dayofmonth, isodow(ts) - 1 AS dayofweek,
           dayofyear(ts) AS dayofyear, week(ts) AS weekofyear, year(ts) AS year
    FROM parsed WHERE ts IS NOT NULL
), long AS (
    SELECT f, x FROM base UNPIVOT INCLUDE NULLS (x FOR f IN (
        demand, precip, temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth,
        CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear,
        CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year))
), stats AS (
    SELECT f, count(*) AS n_rows, count_if(x IS NULL OR isnan(x)) AS n_missing,
           min(x) FILTER (WHERE NOT isnan(x)) AS lo, max(x) FILTER (WHERE NOT isnan(x)) AS hi
    FROM long GROUP BY f
), bins AS (
    SELECT l.f, CASE WHEN s.lo = s.hi THEN 0 ELSE least(9, floor((l.x - s.lo) * 10 / (s.hi - s.lo))) END AS b
    FROM long l JOIN stats s USING (f) WHERE l.x IS NOT NULL AND NOT isnan(l.x)
), counts AS (
    SELECT s.f, list(coalesce(c.n, 0) ORDER BY k.k) AS bin_counts
    FROM stats s CROSS JOIN range(10) k(k)
    LEFT JOIN (SELECT f, b, count(*) AS n FROM bins GROUP BY f, b) c ON c.f = s.f AND c.b = k.k
    GROUP BY s.f
)
SELECT s.f AS feature, s.n_rows, s.n_missing, s.lo, s.hi, c.bin_counts
FROM stats s JOIN counts c USING (f)
