"""Jobs that ingest deliveries and build the event log."""
