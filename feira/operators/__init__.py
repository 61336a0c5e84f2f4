"""Reusable relational and statistical building blocks shared by the jobs."""
