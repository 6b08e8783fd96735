"""DataFrame transformations that implement the study's analyses."""
