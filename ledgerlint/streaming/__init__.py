"""Structured Streaming jobs: validate a feed as files land, count failures, track
first-seen IDs and monitor late loads."""
