"""End-to-end jobs that chain the operators, decide what is persisted, and can be rerun after an interruption."""
