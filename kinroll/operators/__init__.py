"""Reusable DataFrame-to-DataFrame transformations. Publishing the results is left to ``plans``."""
