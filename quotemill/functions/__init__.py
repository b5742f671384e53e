"""Column expressions shared by the loads, marts and analytics."""
