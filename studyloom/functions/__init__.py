"""functions of studyloom."""
