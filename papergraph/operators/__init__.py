"""DataFrame operators of the paper pipeline."""
