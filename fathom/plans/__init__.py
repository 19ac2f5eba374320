"""Composed jobs: crawl rounds, replay, snapshots with completion markers, the stored search index."""
