"""Column expressions: each function takes and returns columns and runs inside the JVM."""
