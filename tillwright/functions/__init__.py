"""Column expressions for money, text, dates and JSON. All of them run in the JVM."""
