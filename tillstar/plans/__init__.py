"""Multi-step workflows that modify tables, ordered so they can be safely restarted after an interruption at any step."""
