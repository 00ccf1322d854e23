"""Column expressions for text, URLs, HTML and CSV. All of them run in the JVM."""
