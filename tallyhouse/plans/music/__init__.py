"""Music analytics: the daily genre KPI, plus cleaning, statistics and insights for songs, listeners and plays."""
