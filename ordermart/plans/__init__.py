"""Multi-step jobs with side effects: publishing, loading, mart builds, refresh."""
