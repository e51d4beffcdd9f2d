"""Column expressions: cent rounding, UTC days and hours, time-sortable ids and
the settlement rules for a single step from a known state."""
