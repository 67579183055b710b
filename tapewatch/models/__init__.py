"""Statistical baselines and scoring models that complement the fixed rules."""
