"""DataFrame -> DataFrame operators of the herd telemetry jobs."""
