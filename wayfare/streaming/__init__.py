"""File-by-file stream processing with durable progress."""
