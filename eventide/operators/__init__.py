"""DataFrame-to-DataFrame operators. Each works on a batch DataFrame and, unless stated, on a stream."""
