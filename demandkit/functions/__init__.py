"""Column expressions shared by the jobs (time slots, text helpers)."""
