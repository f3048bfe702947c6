"""Column expressions shared by the jobs: names, timestamps, lap-time text, audit stamps."""
