"""Models and their distributed training on Spark."""
