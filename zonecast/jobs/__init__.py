"""Entry points that run plans and save their results to a workspace."""
