WITH RECURSIVE holders AS (
    SELECT DISTINCT
        candidate_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM exam_emails
    WHERE contains(email, '@')
), personal AS (
    SELECT * FROM holders QUALIFY count(*) OVER (PARTITION BY address) <= 5
), links AS (
    SELECT a.candidate_id AS here, b.candidate_id AS there
    FROM personal AS a JOIN personal AS b USING (address)
), reached(candidate_id, other) AS (
    SELECT candidate_id, candidate_id FROM exam_emails
    UNION
    SELECT candidate_id, there FROM reached JOIN links ON other = here
)
SELECT candidate_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
