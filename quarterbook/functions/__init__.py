"""Column expressions. All use only Spark built-in functions and work regardless of ANSI mode or session time zone."""
