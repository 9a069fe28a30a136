"""Models that learn each symbol's behaviour from history. Fitting and scoring both run on Spark."""
