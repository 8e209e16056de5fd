"""DataFrame operators, independent of file I/O and job orchestration."""
