"""Pipelines that compose operators to load datasets, clean them and analyse disturbances."""
