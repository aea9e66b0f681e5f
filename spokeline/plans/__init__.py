"""Multi-step batch jobs that write output and are safe to rerun after an interruption."""
