"""The shop's jobs: staging, marts, incremental runs, snapshots, checks."""
