"""Column functions: the growth rule, strict number parsing, chat rules and reply wording."""
