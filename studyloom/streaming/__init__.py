"""streaming of studyloom."""
