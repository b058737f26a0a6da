"""Pipelines that compose the operators and publish warehouse tables."""
