"""DataFrame -> DataFrame steps of the similarity jobs."""
