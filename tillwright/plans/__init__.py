"""Batch jobs: each runs operators against a warehouse and publishes the result as one version."""
