SELECT * FROM ({{similar_configuration_pairs}}) WHERE abs(laptop_speed - offer_speed) <= 0.1e0
