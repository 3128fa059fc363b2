"""Jobs that load, build, refresh, publish and copy tables.

Every job is safe to interrupt and rerun. Readers see the previous table versions until a job completes.
"""
