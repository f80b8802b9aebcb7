-- Runs of days with more than 5% missing values, per deployment and feature.
WITH rows AS (
    SELECT DISTINCT * FROM captured_inputs
), long AS (
    SELECT deployment, CAST(timezone('UTC', request_time) AS DATE) AS d, f, x
    FROM (SELECT deployment, request_time, precip, temp, hour::DOUBLE AS hour, dayofmonth::DOUBLE AS dayofmonth, dayofweek::DOUBLE AS dayofweek,
                 dayofyear::DOUBLE AS dayofyear, weekofyear::DOUBLE AS weekofyear, year::DOUBLE AS year FROM rows)
    UNPIVOT INCLUDE NULLS (x FOR f IN (precip, temp, hour, dayofmonth, dayofweek, dayofyear, weekofyear, year))
), daily AS (
    SELECT deployment, f, d, count_if(x IS NULL OR isnan(x)) / count(*) AS rate FROM long GROUP BY ALL
), marked AS (
    SELECT *, count_if(rate <= 0.05) OVER (PARTITION BY deployment, f ORDER BY d) AS run,
           max(d) OVER (PARTITION BY deployment) AS latest
    FROM daily
)
SELECT deployment, f AS feature, min(d) AS first_day, max(d) AS last_day, count(*) AS n_days, max(rate) AS worst_value,
       max(d) = max(latest) AS is_open
FROM marked WHERE rate > 0.05 GROUP BY deployment, f, run
