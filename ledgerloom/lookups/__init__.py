"""Single and batch lookup queries over the stored history."""
