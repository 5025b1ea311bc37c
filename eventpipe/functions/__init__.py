"""Column expressions. All are built from Spark functions and work with ANSI mode on or off."""
