"""DataFrame-to-DataFrame operators. Each is one lazy plan; callers compose them."""
