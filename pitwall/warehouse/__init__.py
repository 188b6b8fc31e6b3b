"""The racing warehouse: its twelve tables and the jobs that load and update them."""
