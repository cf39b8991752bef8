"""Column expressions shared by the operators: time, ids, conditions, symbols."""
