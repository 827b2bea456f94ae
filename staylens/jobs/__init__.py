"""Command-line jobs: ``python -m staylens.jobs.preprocess|train|evaluate``."""
