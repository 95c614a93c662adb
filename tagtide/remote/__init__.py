"""Read and write points in a remote store through its HTTP JSON API."""
