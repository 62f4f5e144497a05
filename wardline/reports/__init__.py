"""Study tables, patient flow, coding patterns, surveillance and approximate aggregates."""
