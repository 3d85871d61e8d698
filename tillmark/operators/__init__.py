"""DataFrame transformations. Publishing the output is left to the jobs in `plans`."""
