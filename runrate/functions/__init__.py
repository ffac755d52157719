"""Column expressions for parsing, money, calendar periods and hash keys. All run inside the JVM."""
