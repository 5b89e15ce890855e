"""DataFrame-to-DataFrame jobs; they take no paths and no session, so batch and stream share them."""
