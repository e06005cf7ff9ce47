"""sources of studyloom."""
