"""Table-level plans: how bronze becomes silver, silver becomes gold, and how quality is reported."""
