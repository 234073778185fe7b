"""End-to-end jobs that read input paths and write results. The CLI is a thin wrapper over them."""
