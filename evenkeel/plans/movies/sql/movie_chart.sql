{{movies_best_first}} LIMIT 100
