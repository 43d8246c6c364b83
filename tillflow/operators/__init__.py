"""DataFrame -> DataFrame steps: dedup, counted joins, linking, checks, reports."""
