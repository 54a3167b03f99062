"""Analysis of response coverage and score changes across survey waves."""
