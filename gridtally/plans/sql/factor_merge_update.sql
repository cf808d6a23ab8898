SELECT * FROM merged_factors
