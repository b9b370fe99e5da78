"""Column expressions for event types, timestamps, amounts and line protocol."""
