"""Ready-made jobs: each reads the input tables of a folder and returns one result DataFrame."""
