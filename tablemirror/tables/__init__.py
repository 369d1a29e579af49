"""Mirror table storage and write operations."""
