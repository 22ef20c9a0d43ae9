"""End-to-end warehouse pipelines that can be restarted after an interruption at any point."""
