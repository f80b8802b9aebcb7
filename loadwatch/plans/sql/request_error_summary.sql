-- Daily deliveries, requests and rows per deployment and error kind.
WITH req AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM scoring_requests
), parts AS (
    SELECT *,
           coalesce(json_type(j) = 'OBJECT', false) AS doc_obj,
           coalesce(json_type(j, '$.input_data') = 'OBJECT', false) AS in_obj,
           CASE WHEN json_type(j, '$.input_data.data') = 'ARRAY' THEN json_extract(j, '$.input_data.data') END AS data,
           CASE WHEN json_type(j, '$.input_data.index') = 'ARRAY' THEN json_extract(j, '$.input_data.index') END AS idx,
           CASE WHEN json_type(j, '$.input_data.columns') = 'ARRAY' THEN json_extract_string(j, '$.input_data.columns[*]') END AS cols
    FROM req
), labelled AS (
    SELECT *, CAST(json_array_length(data) AS INTEGER) AS n_rows,
           CASE WHEN NOT doc_obj THEN 'bad_json'
                WHEN NOT in_obj THEN 'missing_input_data'
                WHEN data IS NULL THEN 'missing_data'
                WHEN idx IS NULL THEN 'missing_index'
                WHEN cols IS NULL THEN 'missing_columns'
                WHEN len(list_distinct(cols)) <> len(cols) THEN 'duplicate_columns'
                WHEN NOT list_has_all(cols, ['precip', 'temp', 'hour', 'dayofmonth', 'dayofweek', 'dayofyear', 'weekofyear', 'year']) THEN 'missing_feature'
                WHEN list_bool_or(list_transform(CAST(json_extract(data, '$[*]') AS JSON[]),
                     lambda r: json_type(r) <> 'ARRAY' OR json_array_length(r) <> len(cols))) THEN 'ragged_row'
                WHEN json_array_length(idx) <> json_array_length(data) THEN 'index_length'
           END AS error
    FROM parts
), g AS (
    SELECT deployment, CAST(timezone('UTC', request_time) AS DATE) AS day, coalesce(error, 'ok') AS error,
           correlation_id, count(*) AS n, arg_min(n_rows, struct_pack(t := request_time, b := body)) AS rows
    FROM labelled GROUP BY ALL
)
SELECT deployment, day, error, sum(n) AS n_deliveries, count(*) AS n_requests, coalesce(sum(rows), 0) AS n_rows
FROM g GROUP BY ALL
