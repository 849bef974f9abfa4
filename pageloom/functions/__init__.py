"""Column expressions and naming rules. Nothing here reads or shuffles data."""
