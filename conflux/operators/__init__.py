"""Table operators used by jobs: steps, profiles, previews, latest-row merges."""
