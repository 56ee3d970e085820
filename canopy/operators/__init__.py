"""DataFrame-to-DataFrame hierarchy operators."""
