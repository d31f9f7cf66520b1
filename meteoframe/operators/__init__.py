"""DataFrame operators over readings and stations that the jobs are composed from."""
