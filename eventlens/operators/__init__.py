"""DataFrame-to-DataFrame operators. Each works on batch input; most also on streams."""
