"""Incremental jobs: manifests and score monitors maintained as label and score rows arrive."""
