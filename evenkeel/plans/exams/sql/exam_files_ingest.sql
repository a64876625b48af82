WITH fields AS (
    SELECT line_id, file_kind, split_part(line, ' ', 1) AS id, split_part(line, ' ', 2) AS value
    FROM exam_lines
), checked AS (
    SELECT *, CASE
        WHEN file_kind NOT IN ('ids', 'emails', 'scores') THEN 'bad_kind'
        WHEN NOT regexp_full_match(id, '[-+]?[0-9]+') THEN 'bad_id'
        WHEN TRY_CAST(id AS BIGINT) IS NULL THEN 'bad_id'
        WHEN value = '' THEN 'no_value'
        WHEN file_kind = 'scores' AND (
            regexp_full_match(value, '[-+]?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')
            AND isfinite(TRY_CAST(value AS DOUBLE))) IS NOT TRUE THEN 'bad_score'
    END AS problem
    FROM fields
)
SELECT
    line_id,
    file_kind,
    CASE WHEN problem IS NULL THEN TRY_CAST(id AS BIGINT) END AS candidate_id,
    CASE WHEN problem IS NULL AND file_kind = 'ids' THEN value END AS candidate_name,
    CASE WHEN problem IS NULL AND file_kind = 'emails' THEN value END AS email,
    CASE WHEN problem IS NULL AND file_kind = 'scores' THEN TRY_CAST(value AS DOUBLE) END AS score,
    problem
FROM checked
