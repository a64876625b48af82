{{passed_candidates}}
