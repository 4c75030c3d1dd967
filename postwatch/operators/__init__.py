"""DataFrame -> DataFrame operators used by the reports, jobs and streams."""
