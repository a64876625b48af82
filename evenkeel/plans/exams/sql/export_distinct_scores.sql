{{distinct_scores}}
