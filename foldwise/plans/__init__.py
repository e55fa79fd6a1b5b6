"""End-to-end jobs over named tables. Each job takes a session and the folder holding the
tables and returns a DataFrame; nothing is collected except fitted statistics."""
