"""Column expressions shared by the operators (addresses, ids, text, time)."""
