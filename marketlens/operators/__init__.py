"""Generic DataFrame operators that do not depend on a specific table."""
