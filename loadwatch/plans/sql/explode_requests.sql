-- Typed rows of every valid standing request, bound by column name.
WITH standing AS (
    SELECT correlation_id, arg_min(struct_pack(request_time := request_time, body := body, deployment := deployment),
                                   struct_pack(t := request_time, b := body)) AS s
    FROM scoring_requests GROUP BY correlation_id
), req AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM (SELECT correlation_id, s.request_time AS request_time, s.deployment AS deployment, s.body AS body FROM standing)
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
), rows AS (
    SELECT correlation_id, request_time, deployment, cols, idx, CAST(p.pos AS INTEGER) AS row_pos,
           json_extract(data, '$[' || p.pos || ']') AS row
    FROM labelled, LATERAL (SELECT unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos) p
    WHERE error IS NULL
)
SELECT r.correlation_id, r.row_pos, json_extract_string(r.idx, '$[' || r.row_pos || ']') AS row_index, r.request_time, r.deployment,
       CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'precip') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'precip') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'precip') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'precip') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'precip') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'precip') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'precip') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'precip') - 1) || ']'), '$') END AS DOUBLE) END AS precip,
       CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'temp') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'temp') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'temp') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'temp') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'temp') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'temp') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'temp') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'temp') - 1) || ']'), '$') END AS DOUBLE) END AS temp,
       CASE WHEN CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']'), '$') END AS DOUBLE) END = floor(CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']'), '$') END AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'hour') - 1) || ']'), '$') END AS DOUBLE) END AS INTEGER) END AS hour,
       CASE WHEN CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']'), '$') END AS DOUBLE) END = floor(CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']'), '$') END AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofmonth') - 1) || ']'), '$') END AS DOUBLE) END AS INTEGER) END AS dayofmonth,
       CASE WHEN CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']'), '$') END AS DOUBLE) END = floor(CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']'), '$') END AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofweek') - 1) || ']'), '$') END AS DOUBLE) END AS INTEGER) END AS dayofweek,
       CASE WHEN CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']'), '$') END AS DOUBLE) END = floor(CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']'), '$') END AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'dayofyear') - 1) || ']'), '$') END AS DOUBLE) END AS INTEGER) END AS dayofyear,
       CASE WHEN CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']'), '$') END AS DOUBLE) END = floor(CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']'), '$') END AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'weekofyear') - 1) || ']'), '$') END AS DOUBLE) END AS INTEGER) END AS weekofyear,
       CASE WHEN CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']'), '$') END AS DOUBLE) END = floor(CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']'), '$') END AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']'), '$') END, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(CASE WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']') AS VARCHAR) WHEN json_type(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']')) = 'VARCHAR' THEN json_extract_string(json_extract(r.row, '$[' || (list_position(r.cols, 'year') - 1) || ']'), '$') END AS DOUBLE) END AS INTEGER) END AS year
FROM rows r
