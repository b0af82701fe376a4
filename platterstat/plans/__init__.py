"""Jobs: each takes a session and a data folder holding the tables, and
returns the result DataFrame (writing files where the job publishes)."""
