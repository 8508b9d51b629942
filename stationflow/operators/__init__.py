"""DataFrame -> DataFrame steps: cleaning, summaries, checks and reports."""
