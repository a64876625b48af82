SELECT * FROM ({{best_scores}}) WHERE best_score > 9
