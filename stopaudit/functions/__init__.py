"""Column expressions used across jobs; all run inside the JVM (no Python UDFs)."""
