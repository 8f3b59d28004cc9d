"""Column expressions for dates, money, geography, usage bands and raw records. All run inside the JVM."""
