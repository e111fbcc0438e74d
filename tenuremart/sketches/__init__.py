"""Approximate queries using bounded-size sketches that are mergeable across tasks and runs."""
