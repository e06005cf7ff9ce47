"""operators of studyloom."""
