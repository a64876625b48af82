SELECT candidate_id, candidate_name, email, updated_at
FROM candidates JOIN exam_emails USING (candidate_id)
