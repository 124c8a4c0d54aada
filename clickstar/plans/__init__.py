"""Load plans: batch and micro-batch star loads, quarantine, backfills and publishing."""
