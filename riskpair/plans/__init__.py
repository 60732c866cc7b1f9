"""Multi-step jobs: checked refreshes, window rescoring, merges and change reports."""
