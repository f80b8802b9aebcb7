-- Null-value rate of each input in each deployment's distinct captured rows, threshold 0.03.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timeStamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(timeStamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM meter_readings
), base AS (
    SELECT meter_id, site, ts, demand, precip, temp, hour(ts) AS hour, day(ts) AS dayofmonth,
           isodow(ts) - 1 AS dayofweek, dayofyear(ts) AS dayofyear, week(ts) AS weekofyear, year(ts) AS year
    FROM parsed WHERE ts IS NOT NULL
), ci AS (SELECT DISTINCT * FROM captured_inputs),
plong AS (SELECT deployment, f, x FROM (SELECT deployment, CAST(precip AS DOUBLE) AS precip, CAST(temp AS DOUBLE) AS temp, CAST(hour AS DOUBLE) AS hour, CAST(dayofmonth AS DOUBLE) AS dayofmonth, CAST(dayofweek AS DOUBLE) AS dayofweek, CAST(dayofyear AS DOUBLE) AS dayofyear, CAST(weekofyear AS DOUBLE) AS weekofyear, CAST(year AS DOUBLE) AS year FROM ci) UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year))),
dq AS (SELECT deployment, f AS feature, count_if(x IS NULL OR isnan(x)) / count(*) AS value,
              (SELECT count(*) FROM base) AS n_baseline, count(*) AS n_production FROM plong GROUP BY ALL)
SELECT deployment, 'data_quality' AS signal, feature, 'null_value_rate' AS metric, value, 0.03::DOUBLE AS threshold,
       CASE WHEN value IS NULL THEN 'no_data' WHEN value > 0.03 THEN 'breach' ELSE 'ok' END AS status,
       n_baseline, n_production
FROM dq
