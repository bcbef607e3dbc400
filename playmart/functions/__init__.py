"""Column expressions for timestamps, text, JSON and vectors. All run natively in the JVM."""
