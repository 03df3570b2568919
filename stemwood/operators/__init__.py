"""DataFrame operators for cleaning sheet data, computing tree volumes and building reports."""
