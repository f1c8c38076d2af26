"""Generic DataFrame operators, parameterised by column names, rules and thresholds."""
