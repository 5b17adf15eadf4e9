"""Column expressions that are independent of the session time zone, locale and ANSI mode."""
