SELECT candidate_id, trim(e.email, ' ') AS email
FROM exam_emails AS e
WHERE contains(e.email, '@')
QUALIFY row_number() OVER (
    PARTITION BY candidate_id ORDER BY updated_at DESC NULLS LAST, trim(e.email, ' ')) = 1
