"""Column expressions for text, money and calendars. All of them run inside the JVM."""
