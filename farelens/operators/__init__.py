"""DataFrame-to-DataFrame operators; each declares a plan and performs no I/O."""
