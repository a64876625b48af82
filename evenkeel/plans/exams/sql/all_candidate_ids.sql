SELECT candidate_id FROM candidates
UNION SELECT candidate_id FROM exam_scores
UNION SELECT candidate_id FROM exam_emails
