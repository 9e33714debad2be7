"""Plans: dashboard views, validation queries, publishing and the refresh job."""
