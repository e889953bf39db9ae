"""Column expressions for cleaning individual values. All run in the JVM and support batch and streaming."""
