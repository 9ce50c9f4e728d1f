"""Iterative trainers and end-to-end training and evaluation jobs."""
