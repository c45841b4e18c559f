"""Web service health monitoring based on request, error and latency observations."""
