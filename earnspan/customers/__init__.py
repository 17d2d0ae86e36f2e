"""Customer revenue analytics: MRR, rankings, retention and commercial relationships."""
