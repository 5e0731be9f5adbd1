"""Document sources and sinks: request planning, fetching, landing zone, staging CSV."""
