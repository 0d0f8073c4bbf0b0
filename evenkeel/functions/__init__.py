"""Column expressions that use Spark built-ins and behave the same with ANSI mode on or off."""
