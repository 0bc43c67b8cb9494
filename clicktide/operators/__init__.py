"""DataFrame transformations that implement the analytics, independent of any source or sink."""
