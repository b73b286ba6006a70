"""Test the distributed operators against brute-force results on small random inputs."""
