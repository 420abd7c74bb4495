"""Batch jobs: each takes a session and the folder of landed tables and returns its result.

Every module keeps, beside each job, a ``*_SQL`` constant stating the same
result in plain SQL over views named like the tables.
"""
