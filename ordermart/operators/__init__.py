"""DataFrame -> DataFrame transforms: cleaning, deduplication, merge, marts, reports."""
