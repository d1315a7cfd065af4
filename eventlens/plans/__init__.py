"""Named jobs: each is a function of (session, data folder) returning a DataFrame."""
