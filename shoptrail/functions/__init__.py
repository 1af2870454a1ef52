"""Column expressions shared by all analyses. Nothing here reads data or starts a job."""
