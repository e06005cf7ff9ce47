"""plans of studyloom."""
