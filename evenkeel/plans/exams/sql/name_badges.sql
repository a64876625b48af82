SELECT
    candidate_id,
    array_to_string(
        [if(part[1] BETWEEN 'a' AND 'z', upper(part[1]), part[1]) || part[2:]
         FOR part IN regexp_extract_all(coalesce(candidate_name, ''), '[^ -]+')]
        || ['(#' || candidate_id || ')'],
        ' ') AS badge
FROM candidates
