"""Multi-step jobs that read their inputs from storage and persist their outputs."""
