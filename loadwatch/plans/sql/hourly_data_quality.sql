-- Null-value rate of each input per deployment and UTC hour of distinct captured rows.
WITH ci AS (SELECT *, date_trunc('hour', timezone('UTC', request_time)) AS period_start FROM (SELECT DISTINCT * FROM captured_inputs)),
plong AS (SELECT deployment, period_start, f, x FROM (SELECT deployment, period_start, CAST(precip AS DOUBLE) AS precip, CAST(temp AS DOUBLE) AS temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear, CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year FROM ci) UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year)))
SELECT deployment, period_start, f AS feature, count(*) AS n_rows, count_if(x IS NULL OR isnan(x)) AS n_missing,
       count_if(x IS NULL OR isnan(x)) / count(*) AS value, 0.05::DOUBLE AS threshold,
       CASE WHEN count_if(x IS NULL OR isnan(x)) / count(*) > 0.05 THEN 'breach' ELSE 'ok' END AS status
FROM plong GROUP BY ALL
