"""The warehouse's models: staging, dimensions, facts, marts, checks and reports."""
